"""Mixing to target weights: how often to use each document so that domains reach their share.

A classifier learned from a table of labelled documents gives every document
soft membership of each domain. A document then contributes its words to the
domains in proportion, and projected gradient descent finds nonnegative rates,
near 1, for which the expected words of every domain meet its target in the
least-squares sense. One pass sums the words of each domain over all documents
and moves each rate by its own memberships, so only a few numbers ever reach
the session, and a rate is a function of the memberships.

The classifier is naive Bayes over the words that tell domains apart: those whose
presence in a document depends on its domain by a chi-squared test. A word counts
once per document, and the strongest words of a domain other than the first target
also count where they are absent. It is fitted on at most ``max_labelled`` labelled documents,
those with the smallest hash of their id. Unwanted domains have a weight that they
may take up, not one to reach: where one is scarcer than its weight, its documents
stay and no others are thinned.

Null or empty text has the memberships of a text without any telling word. A
domain without labelled documents takes no part; if no document has a label, every
one has the target weights as memberships, so that its rate is 1. Repeated rows
each get a rate. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.text import let, stored

SLOTS = 16_384
MAX_LABELLED = 10_000
PASSES = 25
# A word tells domains apart if this many labelled documents hold it and its chi-squared value is this high.
MIN_DOCUMENTS = 5
MIN_CHI_SQUARED = 20.0
# The least chi-squared value per labelled document of a word whose absence counts too.
STRONG = 0.05


@dataclass(frozen=True)
class DomainModel:
    """The log-likelihood of a text without telling words, by domain, and what each such word adds.

    The words stand in a table with their hashes, each in the slot that its hash names.
    """

    domains: dict[str, float]
    words: dict[int, tuple[int, list[float]]]


def _words(text: Column) -> Column:
    """The hash of every word."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D.,!?]+"), "")
    return F.transform(words, lambda w: F.hash(w))


def _numbers(values: list[str], kind: str) -> Column:
    """A constant array, written as one string so that the plan stays small."""
    return F.split(F.lit(",".join(values)), ",").cast(f"array<{kind}>")


def fit_domains(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Learn the domains named in ``targets`` from the documents that have a label."""
    known = labelled.where(F.col("domain").isin(list(targets))).select(F.col("doc_id").alias("_id"), "domain")
    sample = F.broadcast(known.orderBy(F.xxhash64("_id"), "domain").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_id"))
    found = stored(texts.select("domain", F.array_distinct(_words(F.col("text"))).alias("words")), "labelled-words")
    counted = dict(found.groupBy("domain").count().collect())
    sizes = {d: counted[d] for d in targets if d in counted}
    if not sizes:
        return DomainModel({d: math.log(t / sum(targets.values())) for d, t in targets.items() if t > 0}, {})
    total = sum(sizes.values())
    holding = found.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.array(*[F.count_if(F.col("domain") == d) for d in sizes]).alias("by_domain"))
    surplus = sum(F.pow(F.get("by_domain", F.lit(i)) - F.col("n") * (n / total), F.lit(2.0)) / (F.col("n") * (n / total))
                  for i, n in enumerate(sizes.values()))
    chi_squared = surplus * total / F.greatest(total - F.col("n"), F.lit(1))
    telling = holding.where((F.col("n") >= MIN_DOCUMENTS) & (chi_squared >= MIN_CHI_SQUARED))
    starts = [math.log(size / total) for size in sizes.values()]
    words: dict[int, tuple[int, list[float]]] = {}
    # Where two words share a slot, the more telling one has it.
    strongest = telling.select("word", "n", "by_domain", chi_squared.alias("chi")).orderBy(F.desc("chi"), "word").limit(SLOTS)
    for word, n, by_domain, chi in strongest.collect():
        if word % SLOTS in words:
            continue
        chances = [(k + n / total) / (size + 1) for k, size in zip(by_domain, sizes.values())]
        weights = [math.log(p) for p in chances]
        if chi >= STRONG * total and max(chances) > chances[0]:
            absent = [math.log(1 - p) for p in chances]
            starts = [s + x for s, x in zip(starts, absent)]
            weights = [w - x for w, x in zip(weights, absent)]
        words[word % SLOTS] = word, weights
    return DomainModel(dict(zip(sizes, starts)), words)


def memberships(text: Column, model: DomainModel) -> Column:
    """``n_words`` and ``shares``: the probability of each domain of the model, in its order."""
    starts = list(model.domains.values())
    hashes = _numbers([str(model.words[i][0]) if i in model.words else "0" for i in range(SLOTS)], "int")
    slot = lambda word: F.pmod(word, F.lit(SLOTS))

    def score(found: Column, domain: int) -> Column:
        """Log-odds against the first domain."""
        weights = _numbers([f"{model.words[i][1][domain] - model.words[i][1][0]:.4f}" if i in model.words else "0"
                            for i in range(SLOTS)], "double")
        return let(weights, lambda t: F.aggregate(
            found, F.lit(starts[domain] - starts[0]), lambda total, word: total + F.get(t, slot(word))))

    def scored(words: Column) -> Column:
        telling = let(hashes, lambda t: F.filter(F.array_distinct(words), lambda word: F.get(t, slot(word)) == word))
        scores = let(telling, lambda found: F.array(F.lit(0.0), *[score(found, d) for d in range(1, len(starts))]))
        return F.struct(F.size(words).cast("long").alias("n_words"), let(scores, shares).alias("shares"))

    def shares(scores: Column) -> Column:
        return let(F.transform(scores, lambda s: F.exp(s - F.array_max(scores))), lambda raised: F.transform(
            raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda total, y: total + y)))

    return let(_words(text), scored)


def words_to_reach(have: list[float], targets: list[float], unwanted: list[bool]) -> list[float]:
    """The words each domain should have, given those it has.

    The total is as large as the wanted domain that is scarcest against its
    weight allows without repeating it. Without words in a wanted domain, the
    unwanted ones are treated like wanted ones.
    """
    allows = [(h * sum(targets) / t, u) for h, t, u in zip(have, targets, unwanted) if t > 0 and h > 0]
    total = min([x for x, u in allows if not u] or [x for x, _ in allows], default=0.0)
    return [min(h, total * t / sum(targets)) if u else total * t / sum(targets)
            for h, t, u in zip(have, targets, unwanted)]


def fit_rates(members: DataFrame, targets: list[float], unwanted: list[bool], passes: int = PASSES) -> Column:
    """The rate of a document as a function of ``shares``; ``targets`` are weights of the domains."""
    own = lambda rate: [F.sum(F.col("n_words") * F.get("shares", F.lit(d)) * rate) for d in range(len(targets))]
    have = [x or 0.0 for x in members.agg(*own(F.lit(1.0))).first()]
    wanted = words_to_reach(have, targets, unwanted)
    steps: list[list[float]] = []

    def rate() -> Column:
        rate = F.lit(1.0)
        if steps:
            moves = F.split(F.lit(";".join(",".join(map(repr, s)) for s in steps)), ";")
            rate = F.aggregate(moves, rate, lambda r, move: F.greatest(F.lit(0.0), r - F.aggregate(
                F.zip_with(F.split(move, ",").cast("array<double>"), "shares", lambda g, p: g * p),
                F.lit(0.0), lambda total, x: total + x)))
        return rate

    for _ in range(passes):
        reached = have if not steps else [x or 0.0 for x in members.agg(*own(rate())).first()]
        if all(abs(r - w) <= 1e-3 * max(w, 1.0) for r, w in zip(reached, wanted)):
            break
        steps.append([(r - w) / h if h else 0.0 for r, w, h in zip(reached, wanted, have)])
    return rate()


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
        unwanted: frozenset[str] = frozenset()) -> DataFrame:
    """``doc_id``, ``n_words``, the ``shares`` of the domains, ``rate`` and ``copies`` of every document.

    ``copies`` rounds the rate up or down by a hash of the id, so that its
    expectation is the rate.
    """
    model = fit_domains(docs, labelled, targets)
    scored = docs.select("doc_id", memberships(F.col("text"), model).alias("m")).select("doc_id", "m.*")
    members = stored(scored, "memberships")
    rated = members.withColumn("rate", fit_rates(
        members, [targets[d] for d in model.domains], [d in unwanted for d in model.domains]))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return rated.select("doc_id", "n_words", F.map_from_arrays(F.array(*map(F.lit, model.domains)), "shares").alias("shares"),
                        "rate", F.floor(F.col("rate") + chance).cast("long").alias("copies"))


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains from quality and toxicity labels: toxic, low or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))
