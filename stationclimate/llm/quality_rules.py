"""Quality rules: reject documents whose make-up is far from their language's.

A document is described by two histograms: its characters by class, and its
words by the commonest words of its language. Each is compared with the
language's own histogram over the whole corpus by the Jensen-Shannon distance
(0: equal, 1: nothing in common). How far characters may differ follows from
the distance at which half of the language's documents lie. The distance of
words finds texts that overuse a common word; texts that lack them, such as
lists, word salad and other languages, hold too small a share of a wider list.
Short documents scatter widely by chance, so these rules judge only documents
above a minimum length. Three plain rules come first: a document needs ten
words, and at most a fifth of them may lie in passages that it repeats.

Null or empty text has no words and fails. A null or unlisted language is
compared with all unlisted languages together, and has no wider list. Rows are judged one by one, so
repeated rows get the same verdict, and the corpus statistics are a handful of
rows whatever the corpus holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.text import let, stored

# Six of the commonest words of each language, as written inside a sentence.
COMMON_WORDS = {
    "en": "the of and to in a",
    "de": "der die und in den von",
    "fr": "de la le et les des",
    "es": "de la que el en y",
}
# The words that follow them: every ordinary text holds many of both.
MORE_WORDS = {
    "en": "is that for it was on with be as by are this at from an not or have which",
    "de": "zu das mit auf sich des für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "en un une du que est pour qui dans par pas au sur avec il ce plus se ne",
    "es": "los se del las por un no con una su es para al lo como más o pero sus",
}
OTHER = "other"
CLASSES = ("capitals", "letters", "digits", "blanks", "symbols", "rest")
WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """Greatest distances from the language, and the lengths from which they count.

    The characters may be ``char_spread`` times as far as the language's median
    document, though always ``char_leeway`` and never more than ``char_distance``.
    ``common_share`` is the least share of common words, as a part of the usual one.
    """

    char_distance: float = 0.3
    char_spread: float = 15.0
    char_leeway: float = 0.1
    word_distance: float = 0.6
    common_share: float = 1 / 3
    min_chars: int = 200
    min_words: int = 50


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that the text holds twice or more."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda e, k: e["h"].eqNullSafe(F.get(ordered, k - 1)["h"])
                         | e["h"].eqNullSafe(F.get(ordered, k + 1)["h"]))
        return let(F.sort_array(F.transform(twins, lambda e: e["at"])), covered)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(ordered, repeats)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, let(let(hashes, windows), count)).otherwise(0).cast("long")


def _language(lang: Column) -> Column:
    return F.when(lang.isin(*COMMON_WORDS), lang).otherwise(OTHER)


def _common_words(language: Column) -> Column:
    lists = [F.when(language == name, F.array(*map(F.lit, words.split()))) for name, words in COMMON_WORDS.items()]
    return F.coalesce(*lists, F.array(*map(F.lit, COMMON_WORDS["en"].split())))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _characters(text: Column) -> Column:
    """Character counts: all, capitals, other letters, digits, blanks, symbols and the rest."""
    size = F.char_length

    def classes(n: Column) -> Column:
        letters = n["all"] - n["other"] - n["capitals"]
        rest = n["other"] - n["digits"] - n["blanks"] - n["symbols"]
        return F.struct(*[n[c].alias(c) for c in ("all", "capitals", "digits", "blanks", "symbols")],
                        letters.alias("letters"), rest.alias("rest"))

    def counts(other: Column) -> Column:
        without = lambda pattern: size(other) - size(F.regexp_replace(other, pattern, ""))
        return F.struct(
            size(text).alias("all"), size(other).alias("other"), without(r"\p{N}+").alias("digits"),
            size(F.regexp_replace(text, r"\P{Lu}+", "")).alias("capitals"),
            without(r"[\x20\x09-\x0D]+").alias("blanks"), without(r"[#*$%&|<>]+").alias("symbols"))

    return let(let(F.regexp_replace(text, r"\p{L}+", ""), counts), classes)


def _char_shares(counts: Column) -> Column:
    return F.array(*[F.when(counts["all"] > 0, counts[name] / counts["all"]).otherwise(0.0) for name in CLASSES])


def _word_shares(words: Column, language: Column) -> Column:
    """The share of each common word of the language, then that of all other words."""

    def of(hits: Column) -> Column:
        others = F.size(words) - F.aggregate(hits, F.lit(0), lambda total, n: total + n)
        return F.transform(F.concat(hits, F.array(others)), lambda n: n / F.size(words))

    hits = F.transform(_common_words(language), lambda common: F.size(words) - F.size(F.array_remove(words, common)))
    return F.when(F.size(words) > 0, let(hits, of))


def _common_share(words: Column, language: Column) -> Column:
    """The share of words that are common in the language; null if it is not listed."""

    def share(common: list[str]) -> Column:
        return F.size(F.filter(words, lambda w: w.isin(common))) / F.size(words)

    shares = [F.when(language == name, share(f"{COMMON_WORDS[name]} {MORE_WORDS[name]}".split())) for name in COMMON_WORDS]
    return F.when(F.size(words) > 0, F.coalesce(*shares))


def language_profiles(docs: DataFrame, min_chars: int = QualityLimits.min_chars) -> DataFrame:
    """What is usual in each listed language, and in all others together: at most five rows.

    Medians for the characters and the share of common words, so that a
    minority of junk does not move them, and means for the single words, most
    of which a short text lacks. ``usual_distance`` is the median distance of
    the characters among documents of ``min_chars`` or more.
    """
    text = F.coalesce("text", F.lit(""))
    language = _language(F.col("lang"))
    each = stored(docs.select(
        language.alias("language"), (F.char_length(text) >= min_chars).alias("long"),
        let(_characters(text), _char_shares).alias("chars"),
        let(_words(text), lambda words: F.struct(
            _word_shares(words, language).alias("each"), _common_share(words, language).alias("common"))).alias("words")),
        "histograms")
    median = lambda x: F.percentile_approx(x, 0.5, 1000)
    usual = each.groupBy("language").agg(
        F.array(*[median(F.get("chars", F.lit(i))) for i in range(len(CLASSES))]).alias("usual_chars"),
        F.array(*[F.avg(F.get("words.each", F.lit(i))) for i in range(len(COMMON_WORDS["en"].split()) + 1)]).alias("usual_words"),
        median("words.common").alias("usual_common"))
    distances = each.where("long").join(F.broadcast(usual), "language").groupBy("language").agg(
        median(js_distance(F.col("chars"), F.col("usual_chars"))).alias("usual_distance"))
    return usual.join(F.broadcast(distances), "language", "left")


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def judge_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents with a struct ``quality``: the counts, both distances and the verdict ``kept``.

    It replaces a column of that name.
    """
    docs = docs.drop("quality")
    text = F.coalesce(docs["text"], F.lit(""))
    language = _language(docs["lang"])
    profiles = F.broadcast(language_profiles(docs, limits.min_chars).select(
        F.col("language").alias("_language"),
        F.struct("usual_chars", "usual_words", "usual_common", "usual_distance").alias("_usual")))
    usual = profiles["_usual"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def in_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n"), repeated_words(words).alias("n_repeat"),
            js_distance(_word_shares(words, language), usual["usual_words"]).alias("distance"),
            _common_share(words, language).alias("common"))

    def verdict(chars: Column, distance: Column, words: Column) -> Column:
        failed = (words["n"] < 10) | (100 * words["n_repeat"] > 20 * words["n"])
        reach = F.least(F.lit(limits.char_distance), F.greatest(
            F.lit(limits.char_leeway), limits.char_spread * usual["usual_distance"]))
        lacking = F.coalesce(words["common"] < limits.common_share * usual["usual_common"], F.lit(False))
        far = ((chars["all"] >= limits.min_chars) & (distance > reach)
               | (words["n"] >= limits.min_words) & ((words["distance"] > limits.word_distance) | lacking))
        return F.struct(
            words["n"].alias("n_words"), (chars["all"] - chars["blanks"]).cast("long").alias("word_chars"),
            chars["symbols"].cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            words["n_repeat"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
            distance.alias("char_distance"), words["distance"].alias("word_distance"))

    judged = let(_characters(text), lambda chars: let(
        js_distance(_char_shares(chars), usual["usual_chars"]), lambda distance: let(
            let(_words(text), in_words), lambda words: verdict(chars, distance, words))))
    joined = docs.join(profiles, language == profiles["_language"], "left")
    return joined.select(*[docs[c] for c in docs.columns], judged.alias("quality"))
