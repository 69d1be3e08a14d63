"""Reply trees to conversations and back. All chat turns here are made up."""

from __future__ import annotations

from hashlib import sha256

from stationclimate.llm import chat_trees

CONTROLS = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "<\\|end|>", "a\\nb", None, "", "é" * 50]


def test_round_trip(spark):
    rows = [(c, t, "assistant" if t % 2 else ("user\n\\n" if c == 3 else "user"), CONTROLS[(c + t) % 7])
            for c in range(6) for t in range(1 + 7 * c)] + [(50, None, None, "no turn"), (50, 1, "assistant", "x"), (50, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_trees.digests(chat_trees.format_trees(chat_trees.reply_chain(turns))).collect()}
    for conv in {r[0] for r in rows}:
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in said if role == "assistant")
        assert found[conv][1:5] == (len(said), sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest(),
                                    len(learned), sha256(learned.encode()).hexdigest())


def test_best_branches(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 2.0),
            (1, 4, 2, "user", "c", 5.0), (2, 1, 9, "user", "lost parent", None)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    texts = lambda best: {(r.tree, r.branch): [t for _, t in chat_trees.read_turns(r.formatted)]
                          for r in chat_trees.format_trees(messages, best).collect()}
    assert texts(None) == {(1, 3): ["q", "b"], (1, 4): ["q", "a", "c"], (2, 1): ["lost parent"]}
    assert texts(1) == {(1, 4): ["q", "a", "c"], (2, 1): ["lost parent"]}
