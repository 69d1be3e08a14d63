"""Phrase mining against a plain version that counts every phrase, and tries against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stationclimate.llm import double_array, phrases
from stationclimate.llm.phrases import collocations, drop_parts, strongest
from stationclimate.llm.text import stored


def plain_phrases(docs, least, top):
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for q in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                around[q] = max(around[q], a)
        found = []
        for p, a in frequent.items():
            score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            if 100 * around[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("trie_size", [15, 1_000_000])
def test_equals_plain_count(spark, trie_size):
    rng = random.Random(4)
    words = ["a", "A", "b", "é", "É", "\x00", "\xa0", "go", "on", "c\x1fd", "x-y"]
    made = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 90)))
            for _ in range(60)]
    texts = made + made[:7] + [None, "", " ", ".", "well known words here " * 3000, "Well known\nwords here"]
    docs = [(t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(t, lang, "x", 1, 2) for t, lang in docs], "text string, lang string, phrase string, a int, key int")
    found = strongest(drop_parts(collocations(frame.repartition(5), 6, trie_size)), 25)
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.select(*columns).collect())) == plain_phrases(docs, 6, 25)


def test_no_texts_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert strongest(drop_parts(collocations(empty))).count() == 0


def test_trie_counts_every_place():
    rng = np.random.default_rng(1)
    symbols = rng.integers(-2**63, 2**63, 5000)
    text = np.where(rng.random(40_000) < 0.05, 0, symbols[(rng.random(40_000) ** 9 * 5000).astype(int)])
    there = {tuple(text[i:i + k].tolist()) for i in range(0, 39_000, 2) for k in (1, 2, 3)} | {(1, 2, 3), (int(symbols[0]), 7)}
    there = [s for s in there if 0 not in s]
    counts = Counter(tuple(text[i:i + k].tolist()) for k in (1, 2, 3) for i in range(len(text) - k + 1))
    trie = double_array.build(np.array([s + (0,) * (3 - len(s)) for s in there]))
    known, places = np.unique(text, return_inverse=True)
    assert known[places].tolist() == text.tolist()
    places[text == 0] = -1
    assert trie.count(known, places).tolist() == [counts[s] for s in there]


def test_each_phrase_is_spelled_once(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(phrases, "stored", lambda df, name, **options: kept.setdefault(name + str(len(kept)), stored(df, name, **options)))
    docs = spark.createDataFrame([(f"well known words here {i}", "en") for i in range(40)], "text string, lang string")
    collocations(docs.repartition(8), 30).collect()
    spelled = [df for name, df in kept.items() if name.startswith("spelled-phrases")]
    assert [df.count() for df in spelled] == [3, 2, 1]


def test_a_task_holds_few_chunks_at_once(spark):
    before = spark.conf.get(phrases._BATCH_ROWS)
    sizes = lambda batches: (pa.record_batch({"n": pa.array([batch.num_rows])}) for batch in batches)
    with phrases.few_chunks_at_once(spark):
        found = spark.range(0, 20, 1, 1).mapInArrow(sizes, "n long").collect()
    assert max(r.n for r in found) <= 2 and sum(r.n for r in found) == 20
    assert spark.conf.get(phrases._BATCH_ROWS) == before
