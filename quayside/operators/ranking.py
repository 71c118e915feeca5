"""Ranking operators: global row numbers, top-k with ties, latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    """Row number over the whole DataFrame without funnelling it into one task.

    A window with no partition key runs in a single task. Instead the rows are
    range-partitioned and sorted (``orderBy``), each partition numbers its rows
    locally, and a per-partition offset (the running count of earlier
    partitions, a table of one row per partition) is added back. The sorted
    frame is checkpointed to the shared checkpoint folder so both passes see
    the same partitioning. ``order`` must be a total order (break ties by key).
    Numbers are ``bigint``.
    """
    from quayside.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    # monotonically_increasing_id = (partition index << 33) + position in partition
    local = sorted_df.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # one row per partition: a bounded broadcast
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1) \
        .drop("_pid", "_mono", "_pos", "_off")


def exact_percentiles(df: DataFrame, column: str, shares: list[float]) -> list[float | None]:
    """Exact percentiles of a numeric column, interpolated between neighbours; None without values.

    Values are ranked with ``global_row_number``, so no task sees all of them; the
    driver gets two rows for each share.
    """
    ranked = global_row_number(df.select(F.col(column).cast("double").alias("v")).where("v is not null"), [F.col("v")], "n")
    count = ranked.count()
    if not count:
        return [None] * len(shares)
    places = [share * (count - 1) for share in shares]
    wanted = {int(p) + k for p in places for k in (1, 2)}
    at = {r.n: r.v for r in ranked.where(F.col("n").isin(*wanted)).distinct().collect()}

    def value(p: float) -> float:
        low = int(p)
        return at[low + 1] if p == low else (low + 1 - p) * at[low + 1] + (p - low) * at[low + 2]

    return [value(p) for p in places]


def rank_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Row number within each group without sorting a whole group in one task.

    A global row number over (group, order) is computed with
    ``global_row_number``; subtracting the group's first number (one row per
    group, joined back) gives the position inside the group. Null groups rank
    among themselves.
    """
    numbered = global_row_number(df, [F.col(group).asc_nulls_first(), *order], "_g")
    firsts = numbered.groupBy(group).agg(F.min("_g").alias("_first"))
    j = numbered.join(firsts, numbered[group].eqNullSafe(firsts[group]), "left").drop(firsts[group])
    return j.withColumn(name, F.col("_g") - F.col("_first") + 1).drop("_g", "_first")


def top_k_with_ties(df: DataFrame, partition_cols: list[str], order: list[Column], k: int,
                    name: str = "rk") -> DataFrame:
    """Keep rows whose ``rank()`` within the partition is at most ``k`` (ties share a rank).

    Spark plans a rank filter as a per-partition group limit before the
    shuffle, so each task forwards at most the top rows of each group.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that is greatest under ``order``.

    Runs as a hash aggregate with ``max_by`` over a struct of all columns, which
    combines map-side and never sorts a whole key group.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*order)
    return (df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in others]))
