"""Text quality by logistic regression on hashed word n-grams.

Words and runs of marks are tokens; single tokens and pairs of neighbours are
hashed to a fixed number of weights. The weights are learnt one text at a time
with follow-the-regularised-leader updates, which keep unhelpful ones at
exactly zero, so a score is a short sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.labelled import in_fold, training_sample
from quayside.llm.word_hashes import mix, run_hashes, slices, text_bytes
from quayside.session import ship_package

TRAINING_ROWS = 8_000
WEIGHT_BITS = 18
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
for _low, _high in (("0", "9"), ("A", "Z"), ("a", "z")):
    _KIND[ord(_low):ord(_high) + 1] = 1
_KIND[128:] = 1
_TWICE = np.uint64(0x5BD1E995_5BD1E995)
"""Stands for any word that follows itself, so that stutter is learnt from any words."""


def token_features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct weight numbers of each text's tokens and token pairs."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.int64)] * len(texts)
    kind = _KIND[data]
    change = np.concatenate([[True], kind[1:] != kind[:-1], [True]])
    change[offsets] = True
    cuts = np.flatnonzero(change)
    solid = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][solid], cuts[1:][solid]
    tokens = run_hashes(data, starts, ends)
    at = np.searchsorted(starts, offsets)
    shift = np.uint64(64 - WEIGHT_BITS)
    out = []
    for a, b in zip(at, at[1:]):
        own = tokens[a:b]
        pairs = np.where(own[:-1] == own[1:], _TWICE, mix(own[:-1] * np.uint64(3) + own[1:]))
        out.append(np.unique(np.concatenate([own, pairs]) >> shift).astype(np.int64))
    return out


def follow_the_leader(features: list[np.ndarray], labels: list[int], alpha: float = 10.0, beta: float = 1.0,
                      l1: float = 0.003, l2: float = 0.0, passes: int = 5) -> np.ndarray:
    """Weights of a logistic regression; the last one is the intercept.

    Each text has unit length: its features share the value ``1 / sqrt(count)``.
    """
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)
    rounds = np.random.default_rng(7)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(passes):
        for k in rounds.permutation(len(labels)):
            i = np.append(features[k], 1 << WEIGHT_BITS)
            x = np.full(len(i), 1 / np.sqrt(max(1, len(i) - 1)))
            x[-1] = 1
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None)).astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text; learn from up to ``rows`` labelled documents outside the held-out fold.

    Keeps the columns of ``docs`` and adds ``quality`` (0 to 1), replacing a
    column of that name. A null or empty text gets the score of the intercept
    alone; without any labels every score is 0.5.
    """
    ship_package(docs.sparkSession)
    sample = training_sample(docs, labels, "quality", rows)
    weights = follow_the_leader(token_features(pa.array([t for t, _ in sample], pa.string())), [y for _, y in sample])
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                w = shared.value
                sums = [w[-1] + w[i].sum() / np.sqrt(max(1, len(i))) for i in token_features(part.column("text"))]
                scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))
                kept = [n for n in part.schema.names if n != "quality"]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.array(scores)],
                                                 names=[*kept, "quality"])

    plain = docs.drop("quality")
    return plain.mapInArrow(run, plain.withColumn("quality", F.lit(0.0)).schema)


def document_quality(spark, base: str) -> DataFrame:
    """Quality of every document, and whether its label was kept from the training."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))
