"""Phrase collocation mining: phrases whose words stand together more often than their parts alone.

Words and phrases are counted apart for every language. Words get 64-bit keys,
and texts are stored as numbers of them. Phrases of k words can only be
frequent if their first and last k - 1 words are (the Apriori rule), so each
length looks only at places where both are; a bit filter of fixed size tells
so, and what it lets through by mistake is only counted in vain. The candidates found so are put into
double-array tries of at most ``trie_size`` phrases. Each trie is broadcast,
all places of a text walk through it level by level, and the counts of all
texts are summed. More candidates mean more tries, never a larger one.

A word parts neither at case nor at letters outside ASCII. Null text counts as
empty and a null language as ``und``. No words, no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stationclimate.llm import double_array
from stationclimate.llm.text import UPPER, stored

LONGEST = 4
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"

# Letters in lower case, every end of a piece as a line break, and tabs as blanks; all are single bytes in UTF-8.
_PLAIN = bytes.maketrans((UPPER + PIECE_ENDS + "\t").encode(), (UPPER.lower() + "\n" * len(PIECE_ENDS) + " ").encode())

# Bytes of text whose words are keyed together.
_CHUNK = 6_000_000

_CODEC = "zstd"

# Row groups of the stored keys, which bound what a task holds of them at once.
_ROW_GROUP = 8 * 1024 * 1024

# Chunks sent to Python together, at a few MB each. Spark's own limit counts rows, of which a task has few.
_CHUNKS_AT_ONCE = "2"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Phrases whose counts are sent and summed together.
_BLOCK = 4096

# 64-bit words of a bit filter.
_FILTER = 1 << 20


def word_keys(docs: DataFrame) -> DataFrame:
    """Chunks of texts of one language: each distinct word with its key and count, and their ``places`` in order.

    A place is a word's number in the chunk, or -1 where a piece ends. The
    ``n_places`` of a chunk are packed, so that a task unpacks one chunk at a time.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for text, lang in zip(*batch.columns):
                waiting.setdefault(lang.as_py(), []).append(text.as_py())
                size += len(waiting[lang.as_py()][-1])
                if size >= _CHUNK:
                    yield from map(keyed, waiting, waiting.values())
                    waiting, size = {}, 0
        yield from map(keyed, waiting, waiting.values())

    def keyed(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        words = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        counts = Counter(words)
        counts.pop(b"", 0)
        counts.pop(b"\n", 0)
        found = {w: xxh3_64_intdigest(b"%s\t%s" % (lang.encode(), w)) or 1 for w in counts}
        number = {b"\n": -1, b"": -2} | dict(zip(found, range(len(found))))
        places = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        own = np.fromiter(found.values(), np.uint64, len(found)).view(np.int64)
        rows = pa.StructArray.from_arrays(
            [pa.array(found, pa.binary()), pa.array(own), pa.array(counts.values(), pa.int64())], ["word", "key", "n"])
        places = places[places > -2]
        return pa.record_batch({"lang": pa.array([lang], pa.string()), "words": pa.ListArray.from_arrays([0, len(rows)], rows),
                                "places": [pa.compress(places, _CODEC, asbytes=True)], "n_places": [len(places)]})

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary"), F.coalesce("lang", F.lit("und")))
    return texts.mapInArrow(chunks, "lang string, words array<struct<word: binary, key: long, n: long>>, places binary, n_places long")


@contextmanager
def few_chunks_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hold a few chunks of a task in memory, not all of them."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, _CHUNKS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word keys and the places of each chunk."""
    for keys, packed, n in zip(*batch.columns):
        yield keys.values.to_numpy(), np.frombuffer(pa.decompress(packed.as_buffer(), 4 * n.as_py(), _CODEC), np.int32)


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for every ``key``."""
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    rows = keys.groupBy(F.shiftrightunsigned("key", 44).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(_FILTER, np.int64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[keys >> np.uint64(44)] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def _extended(part: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase from that of all but its last word and that word's."""
    return (part << np.uint64(21) | part >> np.uint64(43)) ^ word


def longer_phrases(texts: DataFrame, frequent: DataFrame, length: int, min_count: int) -> DataFrame:
    """Phrases of ``length`` words that may occur ``min_count`` times: ``key``, that of their ``part``, and the last ``word``.

    Places whose first and last ``length - 1`` words are frequent are summed by
    key alone; only phrases whose key comes often enough are then spelled out,
    each by one of the chunks that hold it.
    """
    context = texts.sparkSession.sparkContext
    parts = context.broadcast(bit_filter(frequent))

    def safe_places(batch: pa.RecordBatch) -> Iterator[tuple[np.uint64, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        for keys, at in _chunks(batch):
            words = np.append(keys, 0).view(np.uint64)[at]
            whole, part = words != 0, words
            for k in range(1, length - 1):
                whole, part = whole[:-1] & (words[k:] != 0), _extended(part[:-1], words[k:])
            safe = whole & _may_hold(parts.value, part)
            start = np.flatnonzero(safe[:-1] & safe[1:])
            part, word = part[start], words[start + length - 1]
            yield np.uint64(xxh3_64_intdigest(at, xxh3_64_intdigest(keys))), (_extended(part, word), part, word)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, (key, _, _) in (places for batch in batches for places in safe_places(batch)):
            key, n = np.unique(key, return_counts=True)
            yield pa.record_batch({"key": pa.array(key.view(np.int64)), "n": pa.array(n),
                                   "chunk": pa.array(np.full(len(key), chunk).view(np.int64))})

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, places in (places for batch in batches for places in safe_places(batch)):
            often = _may_hold(spellers.value, places[0] ^ chunk)
            first = np.unique(places[0][often], return_index=True)[1]
            yield pa.record_batch({name: pa.array(c[often][first].view(np.int64)) for name, c in zip(("key", "part", "word"), places)})

    chunks = texts.select("words.key", "places", "n_places")
    with few_chunks_at_once(texts.sparkSession):
        likely = stored(chunks.mapInArrow(sums, "key long, n long, chunk long").groupBy("key").agg(
            F.sum("n").alias("n"), F.min("chunk").alias("chunk")).where(F.col("n") >= min_count).select("key", "chunk"), "likely-phrases")
    spellers = context.broadcast(bit_filter(likely.select(F.col("key").bitwiseXOR(F.col("chunk")).alias("key"))))
    with few_chunks_at_once(texts.sparkSession):
        found = stored(chunks.mapInArrow(spelled, "key long, part long, word long"), "spelled-phrases")
    return found.distinct().join(likely, "key", "left_semi")


def phrase_counts(texts: DataFrame, phrases: DataFrame, trie_size: int) -> DataFrame:
    """``key`` and count ``a`` of each phrase, given with its word keys ``words``."""
    spark = texts.sparkSession
    n_tries = -(-phrases.count() // trie_size)
    dealt = stored(phrases.select("key", "words", F.pmod(F.xxhash64("key"), F.lit(max(n_tries, 1))).alias("trie")), "dealt-phrases")
    counts = spark.createDataFrame([], "key long, a long")
    for k in range(n_tries):
        rows = dealt.where(F.col("trie") == k).select("key", *[
            F.coalesce(F.get("words", F.lit(i)), F.lit(0)).alias(f"w{i}") for i in range(LONGEST)]).toArrow()
        if rows.num_rows:
            keys, *words = (c.to_numpy() for c in rows.columns)
            trie = spark.sparkContext.broadcast((keys, double_array.build(np.stack(words, 1))))
            with few_chunks_at_once(spark):
                counts = counts.unionByName(stored(_counted(texts, trie), "trie-counts"))
    return counts


def _counted(texts: DataFrame, trie: Broadcast) -> DataFrame:
    """The counts of one trie's phrases: each task sends its table of counts in blocks, and the blocks are summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_keys, phrases = trie.value
        total = np.zeros(len(phrase_keys), np.int64)
        for batch in batches:
            for keys, at in _chunks(batch):
                total += phrases.count(keys, at)
        blocks = range(0, len(total), _BLOCK)
        yield pa.record_batch({"start": pa.array(blocks, pa.int64()),
                               "counts": pa.array([total[i:i + _BLOCK].tobytes() for i in blocks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[start] = totals.get(start, 0) + np.frombuffer(counts, np.int64)
        for start, total in totals.items():
            yield pa.record_batch({"key": pa.array(trie.value[0][start:start + _BLOCK]), "a": pa.array(total)})

    counts = texts.select("words.key", "places", "n_places").mapInArrow(count, "start long, counts binary")
    return counts.repartition("start").mapInArrow(add, "key long, a long")


def collocations(docs: DataFrame, min_count: int = 30, trie_size: int = 1_000_000) -> DataFrame:
    """All phrases of 2 to 4 words found ``min_count`` times: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase is as strong as its weakest cut: ``l`` and ``r`` count the parts on
    both sides of it, and the score is two million times ``a / (l + r)``, cut to
    a whole number.
    """
    texts = stored(word_keys(docs), "word-keys", **{"parquet.block.size": _ROW_GROUP})
    words = stored(texts.select("lang", F.inline("words")).groupBy("lang", "word", "key").agg(
        F.sum("n").alias("a")).withColumn("word", F.col("word").cast("string")), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    level = single = words.where(F.col("a") >= min_count).select(
        "lang", F.col("word").alias("phrase"), "key", F.array("key").alias("words"), "a")
    last = single.select(F.col("key").alias("word"), F.col("phrase").alias("last"))
    levels = []
    for length in range(2, LONGEST + 1):
        longer = longer_phrases(texts, level.select("key"), length, min_count)
        part = level.select(F.col("key").alias("part"), "lang", "phrase", "words")
        level = stored(longer.join(part, "part").join(last, "word").select(
            "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "key",
            F.concat("words", F.array("word")).alias("words")), "phrases")
        levels.append(level)
    phrases = levels[0].unionByName(levels[1]).unionByName(levels[2])
    counted = stored(phrases.join(phrase_counts(texts, phrases, trie_size), "key").where(F.col("a") >= min_count).select(
        "lang", "phrase", "a", F.size("words").alias("length")), "phrase-counts")
    known = single.select("lang", "phrase", "a").unionByName(counted.drop("length"))
    words_of = F.split("phrase", " ")
    cuts = counted.select("lang", "phrase", "a", words_of.alias("w"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        sides = sides.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    weakest = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def drop_parts(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """The phrases without those that mostly occur inside one longer phrase, in at least ``percent`` of their places."""
    size = F.size(F.split("phrase", " "))
    inner = F.expr("""flatten(transform(sequence(2, w - 1), k -> transform(sequence(1, w - k + 1),
        i -> array_join(slice(split(phrase, ' '), i, k), ' '))))""")
    longest = phrases.withColumn("w", size).where("w > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(longest, ["lang", "phrase"], "left")
    return kept.where(F.coalesce(100 * F.col("around") < percent * F.col("a"), F.lit(True))).drop("around")


def strongest(phrases: DataFrame, n: int = 2000) -> DataFrame:
    """The first ``n`` phrases of each language with their ``rank``, by score, then count, then phrase.

    Ranks are taken within parts of a language first, so that one large
    language isn't sorted in one task.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= n)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= n)
