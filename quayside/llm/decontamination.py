"""Benchmark items hidden in a training corpus, by MinHash containment search.

A short test item inside a long document makes the two barely similar, so the
search asks for containment: which items have most of their word shingles in
the document? Items are partitioned by size. In each partition an item is
represented by as many of its smallest shingle hashes as make a miss
impossible: if a document holds the wanted share of the item, it holds some of
those. Documents that do are compared with the item's whole set.

All steps are Spark expressions. Work grows with the corpus; the table of item
hashes is sent to all executors only if a count shows it to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import sent_if_small, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Adds ``shingles``: hashes of each ``width`` words in a row, or of all words of a shorter text."""
    plain = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = F.array_remove(F.split(plain, r"[\x20\x09-\x0D]+"), "")

    def runs(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))
        return F.when(F.size(w) >= width, each).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(
            F.array().cast("array<bigint>"))

    # As a variable of the outer function the words are split once, not for each shingle.
    return df.withColumn("shingles", F.transform(F.array(words), runs)[0])


def _needed(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / 100).cast("int")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold at least ``percent`` % of a test item's distinct shingles.

    Returns a row for each such pair of different rows: ``doc_id``, ``item_id``,
    ``n_shared``, ``n_item``, ``containment`` and ``doc_key``, a hash of the
    document's id and text. Documents and items without words match nothing;
    an item of fewer than ``width`` words only equals a text of just its words.
    """
    sets = (_with_shingles(items.select("item_id", "text"), width)
            .select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item")).where("size(item) > 0")
            .dropDuplicates().withColumn("n", F.size("item")))
    sets = stored(sets.withColumn("item_key", F.xxhash64("item_id", "item")), "item-sets")
    # Largest size of the item's partition (1, 2-3, 4-7, ...) and what items of that size may lack.
    top = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    kept = (top - _needed(top, percent) + 1).cast("int")
    minima = (sets.withColumn("kept", F.least(kept, F.col("n")))
              .select("item_key", F.greatest(F.lit(1), F.col("kept") - (F.col("n") - _needed(F.col("n"), percent)))
                      .alias("hits_needed"), F.explode(F.slice("item", F.lit(1), F.col("kept"))).alias("shingle")))

    rows = (_with_shingles(docs.select("doc_id", "text", _key().alias("doc_key")), width)
            .select("doc_key", F.explode("shingles").alias("shingle")))
    near = (rows.join(sent_if_small(minima), "shingle").groupBy("doc_key", "item_key")
            .agg(F.count_distinct("shingle").alias("hits"), F.first("hits_needed").alias("hits_needed"))
            .where("hits >= hits_needed").select("doc_key", "item_key"))
    near = stored(near, "near-items")

    texts = (docs.select("doc_id", "text", _key().alias("doc_key"))
             .join(sent_if_small(near.select("doc_key").distinct()), "doc_key", "left_semi").dropDuplicates(["doc_key"]))
    whole = _with_shingles(texts, width).select("doc_id", "doc_key", "shingles")
    shared = F.size(F.array_intersect("item", "shingles"))
    return (near.join(sent_if_small(sets, 50_000), "item_key").join(whole, "doc_key")
            .select("doc_id", "item_id", shared.cast("long").alias("n_shared"), F.col("n").cast("long").alias("n_item"),
                    (shared / F.col("n")).alias("containment"), "doc_key")
            .where(100 * F.col("n_shared") >= percent * F.col("n_item")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; all columns stay as they are.

    Null and empty texts stay, as do repeated rows of kept texts. Without items nothing goes.
    """
    found = stored(find_contaminated(docs, items).select("doc_key").distinct(), "contaminated")
    own = docs.select(F.struct(*docs.columns).alias("own"), _key().alias("doc_key"))
    return own.join(sent_if_small(found), "doc_key", "left_anti").select("own.*")


def benchmark_leaks(spark, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_contaminated(spark.read.parquet(f"{base}/documents.parquet"),
                             spark.read.parquet(f"{base}/benchmark.parquet")).drop("doc_key")
