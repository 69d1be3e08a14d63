"""Text operators against plain versions of what they compute, on small and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from stationclimate.llm import licenses, line_dedup, quality_rules, sharding, simhash, token_store, url_filters
from stationclimate.llm.decontaminate import find_leaks
from stationclimate.llm.mixing import label_domains, mix

BLANK = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def repeated(words):
    seen = defaultdict(list)
    for i in range(len(words) - 4):
        seen[tuple(words[i:i + 5])].append(i)
    return len({i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)})


def test_quality_counts(docs, texts):
    found = rows(quality_rules.judge_documents(docs).select("doc_id", "quality.*"))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, r = re.findall(BLANK, text or ""), found[i]
        lines = [x for x in (text or "").split("\n") if re.search(BLANK, x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated(words), i
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert not (r.base_failed and r.kept) and r.kept is not None


def test_shouting_is_far_from_its_language(spark):
    plain = [(i, f"the river of stones runs to a lake in the hills and number {i} is on the map " * 1 + " ".join(
        f"word{i}x{k}" if k % 9 == 0 else "quiet" + "abcdefgh"[k % 8] + chr(97 + k % 26) for k in range(80)), "en") for i in range(20)]
    loud = [(99, " ".join(f"LOUD{chr(65 + k % 26)}{chr(65 + k // 4)}!!" for k in range(90)), "en")]
    found = rows(quality_rules.judge_documents(spark.createDataFrame(plain + loud, "doc_id long, text string, lang string")))
    assert [i for i, r in found.items() if not r.quality.kept] == [99]


def test_texts_without_common_words_are_far_from_their_language(spark):
    """The texts are made up: prose, a list of words, a table of words and a German text labelled English."""
    rng = random.Random(2)
    nouns = [a + b for a in "river stone hill lake road field house tree".split() for b in "side ward land mark work bank".split()]
    prose = lambda common: " ".join(rng.choice(common.split() if k % 3 == 0 else nouns) for k in range(120))
    english = [prose("the of and to in a is that for it was on with") for _ in range(20)]
    odd = [" ".join(rng.choices(nouns, k=120)), " | ".join(rng.choices(nouns, k=120)), prose("der die und den von zu das mit auf")]
    rows_ = [(i, t, "en") for i, t in enumerate([*english, *odd])] + [(50, odd[0], "fi")]
    found = rows(quality_rules.judge_documents(spark.createDataFrame(rows_, "doc_id long, text string, lang string")))
    assert [i for i, r in found.items() if not r.quality.kept] == [20, 21, 22]


def test_repeated_lines(docs, texts):
    keys, holders = lambda t: [lower(x).strip(" \t\n\x0b\f\r") for x in (t or "").split("\n")], defaultdict(set)
    for i, text in enumerate(texts):
        for key in keys(text):
            holders[key].add(i)
    found = rows(line_dedup.drop_repeated_lines(docs))
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, keys(text)) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == i]
        assert (found[i].kept_text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_fingerprints_and_groups(docs, texts):
    prints = []
    for text in texts:
        words = re.findall(BLANK, lower(text))
        hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = rows(simhash.near_duplicates(docs))
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group


def test_large_buckets_lose_no_link(spark):
    prints = np.random.default_rng(1).integers(0, 2**13, 400)
    near = spark.createDataFrame([(i, int(p)) for i, p in enumerate(dict.fromkeys(prints.tolist()))], "doc_id long, fingerprint long")
    sets = []
    for chunk in (20, 10_000):
        groups = {i: i for i in range(400)}
        for a, b in simhash.near_links(near, 1, chunk).collect():
            old, new = groups[b], groups[a]
            groups = {k: new if g == old else g for k, g in groups.items()}
        members = defaultdict(set)
        for k, g in groups.items():
            members[g].add(k)
        sets.append(sorted(map(sorted, members.values())))
    assert sets[0] == sets[1] and len(sets[0]) < 400


def test_license_phrases(docs, texts):
    found = rows(licenses.scan_licenses(docs))
    for i, text in enumerate(texts):
        words, places, labels = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), [], set()
        for phrase in licenses.PHRASES:
            at = [k for k in range(len(words)) if words[k:k + len(phrase.words)] == phrase.words]
            places += at
            labels |= {phrase.label} if at else set()
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))), i
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notice_with_missing_words(spark):
    notice = licenses.NOTICES[1].text.replace("binary ", "").title()
    found = licenses.scan_licenses(spark.createDataFrame([(1, "x y " * 50 + notice), (2, "source and binary")], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "bsd", 2: ""}


def test_token_files(docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start = Tokenizer.from_file(path), 0
    files = token_store.write_tokens(docs, path, scratch, end_id=2, max_ids=3000)
    found = rows(token_store.read_documents(files))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes())), (i, text)
        start += len(ids)


def test_words_get_the_tokenizers_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = token_store.WordEncoder(path), Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x600)]
    texts = ["aİ. İ, don't 'stop' a\u0301. \u0958.", "x<|endoftext|>. ", "", "a\tb\x0bc  d",
             *[f"a{c}. x{c}y,# {c}'s {c}{c}! {c}" for c in letters]]
    ids, ends = encoder.encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, ends[:-1])):
        assert found.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_any_token_is_read_alone():
    ids = np.random.default_rng(3).choice([0, 255, 256, 49_407, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    content = token_store.TokenFile(b"".join(token_store.packed(np.array([7, 9]), np.array([2000, 5000]), ids)))
    assert [int(content.ids(i, i + 1)[0]) for i in range(0, 5000, 37)] == ids[::37].tolist()
    assert (content.ids(600, 4999) == ids[600:4999]).all() and content.doc_ids.tolist() == [7, 9]


def test_url_rules(spark):
    urls = ["http://A.example.ORG/en/12?x", "https://example.org/es/", "http://xexample.org/es/1", "http://b.com/de/", "http://b.com/fr/#t",
            "http://org", "ftp://org/?q://z", None, "no url", "", "http://", "http://a.net/x://org/"]
    fits = lambda host, path: max(((len(h + p), h + p, v) for h, p, v in url_filters.RULES
                                   if (host == h or host.endswith("." + h)) and path.startswith(p)), default=(0, None, "allow"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filters.judge_urls(pages, url_filters.rule_table(spark)).collect():
        parts = re.match(r"[^/?#]*", (urls[r.page_id] or "").partition("://")[2])
        host, rest = lower(parts[0]), (urls[r.page_id] or "").partition("://")[2][parts.end():]
        path = re.match(r"[^?#]*", rest)[0]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *fits(host, path)[1:])


def test_leaks_with_other_values(spark):
    item = "A farmer in the north has 12 sheep and buys 30 more, so how many sheep does the farmer have when 12 are sold?"
    docs = ["Some text before. " + item, item.replace("12", "17").replace("30", "44") + " And after.",
            item.replace("12", "17", 1), "has 12 sheep and buys", None, ""]
    found = find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                       spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 5), (1, 5)]


def leaks(spark, docs, items):
    found = find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_leaks_with_words_added_or_missing(spark):
    item = "Yesterday the baker Anna Berg sold 14 loaves of bread to a school and then 9 more to the old inn by the river."
    docs = [item.replace("school", "small school"), item.replace("then ", ""), item.replace("Anna Berg", "Tom"),
            "Yesterday the baker sold bread by the river."]
    assert leaks(spark, docs, [item]) == [(0, 0), (1, 0), (2, 0)]


def test_leaks_dense_in_numbers_and_names(spark):
    items = ["Add 12 , 15 , 18 and 21 , then take 4 7 9 from the sum of 30 31 32 33 34", "11 12 13 14 15 16 17"]
    docs = ["Add 42 , 45 , 48 and 41 , then take 5 8 6 from the sum of 70 71 72 73 74", "so 11 12 13 14 15 16 17 it is",
            "so 21 22 23 24 25 26 27 it is"]
    assert leaks(spark, docs, items) == [(0, 0), (1, 1)]


def test_leaks_after_running_text_and_with_other_line_breaks(spark):
    item = "Maria Lopez Garcia Fernandez gave 3 kg to Ivan Petrov Orlov and 5 kg to her aunt."
    german = "Bauer und Sohn fahren mit dem Wagen zur Stadt und kaufen dort zwei Pferde."
    docs = ["he asked " + item, item.replace(" Ivan", "\nIvan").replace(" Garcia", "\nGarcia"), "gestern sagte er " + german,
            german.replace(" ", "\n")]
    assert leaks(spark, docs, [item, german]) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_rates_reach_the_targets(spark):
    docs = [(i, ("grim awful " if i % 4 == 0 else "calm kind ") * (5 + i % 7) + f"w{i}") for i in range(200)] + [(900, None)]
    labels = [(i, "bad" if i % 4 == 0 else "good") for i in range(0, 200, 3)] + [(901, None)]
    mixed = mix(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, domain string"),
                {"good": 0.95, "bad": 0.05}).collect()
    words = Counter()
    for r in mixed:
        assert r.rate >= 0 and abs(sum(r.shares.values()) - 1) < 1e-9
        for domain, share in r.shares.items():
            words[domain] += share * r.rate * r.n_words
    assert len(mixed) == 201 and abs(words["bad"] / sum(words.values()) - 0.05) < 0.002


def test_mixing_judges_documents_it_was_not_fitted_on(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = label_domains(spark.read.parquet(f"{folder}/labels.parquet")).where("domain is not null").cache()
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("domain", F.lit("a column of the table's own"))
    mixed = mix(docs, labels.where("pmod(xxhash64(doc_id, 1), 2) = 0"), {"clean": 0.98, "low": 0.01, "toxic": 0.01},
                frozenset({"low", "toxic"}))
    held_out = mixed.join(labels.where("pmod(xxhash64(doc_id, 1), 2) = 1"), "doc_id")
    kept = dict(held_out.groupBy("domain").agg(F.avg((F.col("copies") >= 1).cast("int"))).collect())
    assert kept["toxic"] <= 0.1 and kept["clean"] >= 0.97, kept


def test_mixing_without_labels_uses_all(spark):
    labels = spark.createDataFrame([(5, "good")], "doc_id long, domain string")
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "c")], "doc_id long, text string")
    assert [r.copies for r in mix(docs, labels, {"good": 0.9, "bad": 0.1}).collect()] == [1, 1, 1]
    assert mix(docs.limit(0), labels, {"good": 0.9, "bad": 0.1}).count() == 0


def test_a_scarce_unwanted_domain_thins_no_others(spark):
    docs = [(i, ("grim awful " if i == 0 else "calm kind ") * 10 + f"w{i}") for i in range(400)]
    labels = [(i, "bad" if i == 0 else "good") for i in range(0, 400, 4)]
    mixed = rows(mix(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        labels, "doc_id long, domain string"), {"good": 0.98, "bad": 0.02}, frozenset({"bad"})))
    assert all(abs(r.rate - 1) < 0.05 for r in mixed.values())


def test_shards_hold_equal_slots_and_move_little():
    names = [f"s{i}" for i in range(20)]
    table, fewer = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    assert np.ptp(np.bincount(table)) <= 1
    assert ((table != fewer) & (table != 19)).mean() < 0.1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 5004)


def test_columns_named_like_the_operators_own(docs):
    names = ["quality", "_usual", "_language", "kept_text", "n_lines", "n_dropped", "_dropped", "_id", "_key", "slot", "shard",
             "_slot", "_shard", "domain"]
    wide = docs.drop(*names).withColumns({name: F.lit("own") for name in names})
    for apply, results in ((quality_rules.judge_documents, ["quality"]), (line_dedup.drop_repeated_lines, ["kept_text", "n_lines", "n_dropped"]),
                           (lambda d: sharding.place(d, ["a", "b"]), ["slot", "shard"])):
        plain, found = apply(docs.select("doc_id", "text", "lang")), apply(wide)
        assert sorted(found.columns) == sorted(wide.columns)
        as_text = lambda df: sorted(map(str, df.select("doc_id", *results).collect()))
        assert as_text(found) == as_text(plain)
        assert found.select(*set(names) - set(results)).distinct().count() == 1


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (quality_rules.judge_documents(none), line_dedup.drop_repeated_lines(none), simhash.near_duplicates(none),
                   licenses.scan_licenses(none), sharding.place(docs, ["a", "b"]).where("doc_id < 0"),
                   find_leaks(none, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
