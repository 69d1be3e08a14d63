"""Benchmark decontamination: find documents that hold a benchmark item or a re-parameterised copy.

Words are reduced to a template: a number, a unit after a number, or a name
(capitalised words inside a sentence, however many in a row) becomes a
placeholder of its type. A window is five template words, and more where it
needs them to hold three plain words, so that tables of numbers do not match
each other. Every window of every document is hashed; a bitmap of fixed size,
set for the hashes of the benchmark, lets through little else, and what it lets
through is joined with the benchmark's windows.

An item is found where windows close to one offset hold most of its words, so
words may be added or missing in between, and its slots are consistent: equal
values in the item stand for equal values in the document, and different for
different. Line breaks play no part. An item's first word is looked for both as
a plain word and as a name, since a copy may follow running text.

Items with fewer than three plain words or five template words are found by
their literal words only. Null texts have no windows, and neither do items
under five words. Rows that repeat an id are searched together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stationclimate.llm.text import stored

WINDOW = 5
MIN_PLAIN = 3
# Windows whose offsets differ by up to half of this belong to one passage.
DRIFT = 16
BITS = 24
EDGES = ".,;:!?\"'()[]{}"
UNITS = frozenset("mm cm m km g kg mg l ml s ms min h hours minutes seconds days years miles feet inches pounds "
                  "dollars euros percent % $ kb mb gb hz w kw v °c °f".split())
PLAIN, NUMBER, UNIT, NAME = range(4)
DIGIT = re.compile(r"\d")
_CACHE_SIZE = 600_000


class _Words(dict):
    """For each raw word one number: 60 bits of the lower-cased word's hash, then its kind
    wherever it stands (2 bits), whether punctuation follows it and whether it ends a sentence."""

    def __missing__(self, raw: str) -> int:
        letters = raw.isalpha()
        core = raw if letters else raw.strip(EDGES) or raw
        low = core.lower()
        kind = NUMBER if not letters and DIGIT.search(core) else UNIT if low in UNITS else NAME if core[:1].isupper() else PLAIN
        ends = not letters and raw.rstrip("\"')]")[-1:] in tuple(".!?:")
        closes = not letters and raw[-1] in EDGES
        if len(self) >= _CACHE_SIZE:
            self.clear()
        self[raw] = found = xxh64_intdigest(low.encode("utf-8", "surrogatepass")) & ~15 | kind << 2 | closes << 1 | ends
        return found


_known = _Words()


class Template(NamedTuple):
    """The words of a text, and its template: hash, kind and first word of each template word."""

    words: list[str]
    plain: np.ndarray
    typed: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray

    def value(self, at: int) -> str:
        """What stands at a placeholder."""
        stop = self.starts[at + 1] if at + 1 < len(self.starts) else len(self.words)
        return " ".join(self.words[self.starts[at]:stop]).strip(EDGES)


def template(text: str | None, starts_with_name: bool = False) -> Template:
    """The template of a text, whose first word counts as a name if it is capitalised and ``starts_with_name``."""
    words = (text or "").split()
    info = np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))
    plain, kinds = info & ~np.uint64(15), (info >> np.uint64(2) & np.uint64(3)).astype(np.int8)
    goes_on, ends = info & np.uint64(2) == 0, info % 2 == 1
    name, first = kinds == NAME, np.ones(len(words), bool)
    first[1:] = ends[:-1]
    first[:1] = not starts_with_name
    runs_on = np.zeros(len(words), bool)
    runs_on[1:] = name[1:] & name[:-1] & goes_on[:-1]
    before_name = np.append(runs_on[1:], False)
    after_number = np.zeros(len(words), bool)
    after_number[1:] = kinds[:-1] == NUMBER
    kinds = np.where(name & first & ~before_name | (kinds == UNIT) & ~after_number, PLAIN, kinds)
    starts = np.flatnonzero(~runs_on)
    kinds = kinds[starts]
    return Template(words, plain, np.where(kinds == PLAIN, plain[starts], kinds.astype(np.uint64)), kinds, starts)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _hashes(items: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash for each stretch of ``items``, the same wherever it stands."""
    if len(_powers[0]) < len(items):
        factor = 0x9E3779B97F4A7C15
        for k, base in enumerate((factor, pow(factor, -1, 2**64))):
            steps = np.full(2 * len(items), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers[0][:len(items)], out=sums[1:])
    total = (sums[stops] - sums[starts]) * _powers[1][starts]
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def template_windows(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of a template start and stop.

    Two for each five template words: one that goes on, and one that begins
    earlier, until it holds enough plain words. A window that the text is too
    short for stops at 0.
    """
    at = np.arange(max(0, len(kinds) - WINDOW + 1))
    places = np.flatnonzero(kinds == PLAIN)
    if not len(at) or len(places) < MIN_PLAIN:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    before = np.concatenate([[0], np.cumsum(kinds == PLAIN)])
    last, first = before[at] + MIN_PLAIN - 1, before[at + WINDOW] - MIN_PLAIN
    stops = np.where(last < len(places), np.maximum(at + WINDOW, places[np.minimum(last, len(places) - 1)] + 1), 0)
    starts = np.minimum(at, places[np.maximum(first, 0)])
    return at, stops, starts, np.where(first >= 0, at + WINDOW, 0)


def _item_windows(text: str) -> list[tuple]:
    """``item_at``, ``item_stop``, ``window``, ``item_slots``, ``item_word``, ``item_words``, ``item_windows`` and ``literal``."""
    rows = {}
    for named in (False, True):
        t = template(text, named)
        at, stops, starts, ends = template_windows(t.kinds)
        if len(at):
            start, stop, size = np.where(stops > 0, at, starts), np.where(stops > 0, stops, ends), len(t.kinds)
            hashes = _hashes(t.typed, start, stop)
        else:
            start = np.arange(max(0, len(t.words) - WINDOW + 1))
            stop, size = start + WINDOW, len(t.words)
            hashes = _hashes(t.plain, start, stop)
        for a, b, h in zip(start.tolist(), stop.tolist(), hashes.view(np.int64).tolist()):
            # A name at either end of the item may run on in the document, so its value is left open.
            slots = [None if t.kinds[i] == NAME and i in (0, size - 1) else t.value(i)
                     for i in range(a, b) if t.kinds[i] != PLAIN] if len(at) else []
            rows[a, b, h] = (a, b, h, slots, int(t.starts[a]) if len(at) else a, size, len(set(zip(start.tolist(), stop.tolist()))), not len(at))
    return list(rows.values())


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row for each window of each item."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(owner, *row) for owner, text in zip(batch["item_id"], batch["text"]) for row in _item_windows(text)]
            yield pd.DataFrame(rows, columns=["item_id", "item_at", "item_stop", "window", "item_slots", "item_word",
                                              "item_words", "item_windows", "literal"])

    return benchmark.where("item_id is not null and text is not null").select("item_id", "text").mapInPandas(
        found, "item_id long, item_at int, item_stop int, window long, item_slots array<string>, item_word int, "
               "item_words int, item_windows int, literal boolean")


def _document_windows(docs: DataFrame, bitmap, longest: int, literal: bool) -> DataFrame:
    """One row for each window that the bitmap lets through and that is no longer than the ``longest`` of an item.

    ``literal`` adds the windows of literal words, which only some benchmarks need.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(np.frombuffer(bitmap.value, np.uint8), bitorder="little").view(bool)

        def met(items: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[int, int, int]]:
            hashes = _hashes(items, starts, stops)
            through = np.flatnonzero(bits[hashes >> np.uint64(64 - BITS)])
            return zip(starts[through].tolist(), stops[through].tolist(), hashes[through].view(np.int64).tolist())

        for batch in batches:
            rows = []
            for owner, text in zip(batch["doc_id"], batch["text"]):
                t = template(text)
                at, stops, starts, ends = template_windows(t.kinds)
                onward, back = (stops > 0) & (stops - at <= longest), (ends > 0) & (starts < at) & (ends - starts <= longest)
                for a, b, h in met(t.typed, np.append(at[onward], starts[back]), np.append(stops[onward], ends[back])):
                    slots = [t.value(i) for i in range(a, b) if t.kinds[i] != PLAIN]
                    rows.append((owner, a, int(t.starts[a]), h, slots))
                if literal:
                    at = np.arange(max(0, len(t.words) - WINDOW + 1))
                    rows += [(owner, a, a, h, []) for a, _, h in met(t.plain, at, at + WINDOW)]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "word", "window", "slots"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInPandas(
        found, "doc_id long, at int, word int, window long, slots array<string>")


def _bitmap(windows: DataFrame) -> bytes:
    """A bitmap of ``2**BITS`` bits, whatever the number of windows, with those of their hashes set."""
    top = F.shiftrightunsigned("window", 64 - BITS)
    bytes_ = windows.groupBy(F.shiftright(top, 3).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), top.bitwiseAND(7).cast("int"))).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    bitmap[bytes_["at"].to_numpy(np.int64)] = bytes_["bits"].to_numpy(np.uint8)
    return bitmap.tobytes()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``coverage`` of every benchmark item in a document."""
    items = stored(_benchmark_windows(benchmark), "benchmark-windows")
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(items))
    longest, literal = items.agg(F.max(F.col("item_stop") - F.col("item_at")), F.max("literal")).first()
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")), lambda p: p["item"].isNotNull())
    offset = F.col("at") - F.col("item_at")
    # Each offset by itself, and bands of offsets that overlap by half.
    bands = F.array(*[F.struct(F.lit(k).alias("kind"), F.floor(at).alias("at")) for k, at in enumerate(
        (offset, offset / DRIFT, offset / DRIFT + 0.5))])
    met = _document_windows(docs, bitmap, longest or WINDOW, bool(literal)).join(items, "window").select(
        "doc_id", "item_id", F.explode(bands).alias("band"), (F.col("word") - F.col("item_word")).alias("first_word"),
        "item_at", "item_stop", "item_words", "item_windows",
        pairs.alias("pairs"))
    held = F.flatten(F.collect_set(F.sequence("item_at", F.col("item_stop") - 1)))
    passages = met.groupBy("doc_id", "item_id", "band").agg(
        F.min_by("first_word", F.struct("item_at", "first_word")).alias("first_word"),
        (F.size(F.array_distinct(held)) / F.max("item_words")).alias("coverage"),
        (F.count_distinct("item_at", "item_stop") / F.max("item_windows")).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")).where(
            (F.col("coverage") >= min_coverage) & (F.col("windows") > 0.5))
    one_to_one = [F.size(F.array_distinct(F.col("pairs")[side])) == F.size("pairs") for side in ("item", "doc")]
    return passages.where(one_to_one[0] & one_to_one[1]).groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("coverage").alias("coverage"))
