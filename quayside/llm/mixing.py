"""Sampling rates that give a corpus wanted weights of domains, with soft membership.

A table of labelled documents names the domain of some. A naive Bayes classifier
on simple text statistics learns from it the probability of each domain for
every document. Then each document gets a rate, 0 or more, by how many times it
should be used, so that the expected number of words of each domain meets its
target. The rates solve a least-squares problem by projected gradient steps,
starting from 1 each: every step is one aggregation over the corpus, and what
reaches the driver is one number a domain.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

log = logging.getLogger(__name__)

BINS = 12
CLOSE_ENOUGH = 1e-4
"""Largest miss of a target, as a share of all words, at which steps end."""


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, kept: str) -> DataFrame:
    """The column ``kept``, ``n_tokens`` and ``bins``: each statistic of the text as a number from 0 to ``BINS - 1``."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    measured = docs.select(kept, text.alias("t"), words.alias("w")).select(
        kept, F.size("w").cast("long").alias("n_tokens"), F.length("t").alias("n"),
        _without(F.col("t"), "#*$%&|<>!").alias("plain"), _without(F.col("t"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("low"),
        F.size(F.array_distinct("w")).alias("different"))
    n, tokens = F.greatest(F.col("n"), F.lit(1)), F.greatest(F.col("n_tokens"), F.lit(1))

    def bin_of(x: Column) -> Column:
        return F.least(F.lit(BINS - 1), F.greatest(F.lit(0), F.floor(x))).cast("int")

    return measured.select(kept, "n_tokens", F.array(
        bin_of(F.log2(1 + 1000 * (n - F.col("plain")) / n)), bin_of(F.log2(1 + 1000 * (n - F.col("low")) / n)),
        bin_of(BINS * F.col("different") / tokens), bin_of(n / tokens)).alias("bins"))


def learn_domains(statistics: DataFrame, labelled: DataFrame) -> tuple[list[str], Callable[[DataFrame], DataFrame]]:
    """Names of the domains, and a function that adds ``p``, their probabilities in that order, to text statistics.

    ``labelled`` has ``doc_id`` and ``domain``; null and unknown ones teach nothing.
    """
    known = (labelled.where("domain is not null and doc_id is not null").select("doc_id", "domain").distinct()
             .join(statistics, "doc_id"))
    counts = known.select("domain", F.posexplode("bins").alias("statistic", "bin")).groupBy(
        "domain", "statistic", "bin").count().collect()
    names = sorted({r.domain for r in counts})
    if not names:
        return [], lambda rows: rows.withColumn("p", F.array().cast("array<double>")).drop("bins")
    width = 1 + max(r.statistic for r in counts)
    table = np.full((len(names), width, BINS), 0.5)
    for r in counts:
        table[names.index(r.domain), r.statistic, r.bin] += r["count"]
    prior = np.log(table[:, 0].sum(axis=1) / table[:, 0].sum())
    chance = np.log(table / table.sum(axis=2, keepdims=True))

    def score(d: int) -> Column:
        found = [F.element_at(F.array(*map(F.lit, chance[d, s].tolist())), F.col("bins")[s] + 1) for s in range(width)]
        return reduce(lambda a, b: a + b, found, F.lit(float(prior[d])))

    def judge(rows: DataFrame) -> DataFrame:
        scored = rows.withColumn("s", F.array(*[score(d) for d in range(len(names))]))
        scored = scored.withColumn("e", F.transform("s", lambda x: F.exp(x - F.array_max("s"))))
        total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
        return scored.withColumn("p", F.transform("e", lambda x: x / total)).drop("s", "e", "bins")

    return names, judge


def fit_rates(docs: DataFrame, targets: list[float]) -> Column:
    """The rate of each row of ``docs`` (``n_tokens``, ``p``), as an expression of ``p``.

    ``targets`` are the wanted numbers of words. The squared misses are weighed so
    that small domains are met as soon as large ones. If targets can't be met,
    because a domain has no text, the rest comes as close as it can, and a warning
    tells how far each domain is off.
    """
    d = range(len(targets))
    p = [F.col("p")[i] for i in d]
    sums = docs.agg(*[F.sum(F.col("n_tokens") * p[i] * p[j]) for i in d for j in d]).first()
    spread = np.array([x or 0.0 for x in sums], dtype=float).reshape(len(targets), -1)
    scale = np.maximum(np.diag(spread), 1e-9)
    unit = spread / np.sqrt(np.outer(scale, scale))
    step = 1 / max(1e-9, float(np.linalg.eigvalsh(unit).max()))
    moves: list[list[float]] = []

    def rate() -> Column:
        if not moves:
            return F.lit(1.0)
        past = F.array(*[F.array(*map(F.lit, m)) for m in moves])
        return F.aggregate(past, F.lit(1.0), lambda w, m: F.greatest(
            F.lit(0.0), w + reduce(lambda a, b: a + b, [m[i] * p[i] for i in d])))

    before = None
    while True:
        now = docs.withColumn("rate", rate()).agg(*[F.sum(F.col("rate") * F.col("n_tokens") * p[i]) for i in d]).first()
        miss = np.array(targets) - np.array([x or 0.0 for x in now])
        if np.abs(miss).max(initial=0) <= CLOSE_ENOUGH * sum(targets):
            return rate()
        if before is not None and np.allclose(miss, before, rtol=1e-4):
            log.warning("targets can't be met; words missing by domain: %s", miss.round().tolist())
            return rate()
        before = miss
        moves.append([float(x) for x in step * miss / scale])


def _fitted(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame], list[Column]]:
    """Text statistics with domain probabilities, the function that adds these, and the resulting columns."""
    statistics = stored(text_statistics(docs, "doc_id"), "text-statistics")
    names, judge = learn_domains(statistics, labelled)
    known = stored(judge(statistics), "domain-probabilities")
    words = known.agg(F.sum("n_tokens")).first()[0] or 0
    total = sum(weights.values())
    rate = fit_rates(known, [words * weights.get(n, 0.0) / total for n in names]) if names else F.lit(1.0)
    domains = F.map_from_arrays(F.array(*map(F.lit, names)).cast("array<string>"), "p")
    return known, judge, [F.col("n_tokens"), domains.alias("domains"), rate.alias("rate")]


def mix_to_weights(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """How often to use each document: the columns of ``docs`` with ``n_tokens``, ``domains`` (probabilities) and ``rate``.

    ``labelled`` names the domain of some documents by ``doc_id``, for instance
    their source. ``weights`` are wanted shares of the words by domain; one that it
    doesn't name gets none. The whole mixture has as many words as ``docs``.

    Repeated rows, null ids and empty texts (of 0 words) get rates like all
    others. If no document has a known domain, there is nothing to mix by: every
    rate is 1 and ``domains`` is empty. Columns of ``docs`` with the new names are replaced.
    """
    added = ("n_tokens", "domains", "rate")
    _, judge, found = _fitted(docs, labelled, weights)
    # A rate depends on nothing but the text. Judging it again is cheaper than joining whole texts with their rates.
    own = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("own"), "text")
    return judge(text_statistics(own, "own")).select("own.*", *found)


QUALITY_WEIGHTS = {"prose": 0.95, "noise": 0.05}


def quality_domains(labels: DataFrame) -> DataFrame:
    """The table of labels as domains: well-written text, and all that isn't."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "prose").when(F.col("quality") == 0, "noise")
                         .alias("domain"))


def document_rates(spark, base: str) -> DataFrame:
    """Rates that make the corpus 95 % prose and 5 % noise."""
    known, _, found = _fitted(spark.read.parquet(f"{base}/documents.parquet"),
                              quality_domains(spark.read.parquet(f"{base}/labels.parquet")), QUALITY_WEIGHTS)
    return known.select("doc_id", *found)
