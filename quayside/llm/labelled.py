"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CHARS = 100_000
"""Longer texts are given a language like all others, but don't teach it."""
SAMPLE_CHARS = 50_000_000
"""Characters of all texts of a training sample together."""


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for measuring, by the checksum of its id. A null id doesn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int = SAMPLE_CHARS) -> list[tuple[str, int]]:
    """Up to ``rows`` labelled texts outside the held-out fold, ``chars`` characters in all, spread evenly by a hash of the id.

    Ids with several different labels are left out. A text that no longer fits is
    left out, and shorter ones after it may still teach. Only the chosen rows
    reach the driver; both bounds hold at any size of the tables.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(5, 0))
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
              .where("label = most").orderBy(*order).limit(rows).select("doc_id", "label"))
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    # At most ``rows`` lengths: which texts fit is decided before any text leaves its executor.
    sizes = (texts.select("doc_id", F.xxhash64("text").alias("hash"), F.length("text").alias("n"), *[o.alias(f"o{i}") for i, o in enumerate(order)])
             .orderBy("o0", "o1", "hash").limit(rows).collect())
    fitting = []
    for r in sizes:
        if r.n <= chars:
            chars -= r.n
            fitting.append((r.doc_id, r.hash))
    kept = docs.sparkSession.createDataFrame(fitting, "doc_id long, hash long").distinct()
    found = (texts.withColumn("hash", F.xxhash64("text")).join(F.broadcast(kept), ["doc_id", "hash"])
             .orderBy("doc_id", "text").limit(len(fitting)).collect())
    return [(r.text, int(r.label)) for r in found]
