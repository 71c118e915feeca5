"""Products for each customer, from what customers with the same purchases buy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import as_long
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.session import checkpoint_root, ship_package
from quayside.sources.cdc import Feed

PURCHASES, SIMILARITIES = 1_000_000, 2_000_000
"""Mean rows of each kind in a block of customers and candidates."""
CELLS = 4_000_000
"""Numbers that a block adds up at once."""


def purchases(feed: Feed, day=DEFAULT_RUN_DAY) -> DataFrame:
    """``user_id`` and ``sku_id``: who bought what, in orders paid by the end of the day. Repeat purchases count once."""
    paid = feed.shop("payment_info", day).where("payment_status = '1602'").select("order_id").distinct()
    orders = feed.shop("order_info", day).select(F.col("id").alias("order_id"), as_long("user_id").alias("user_id"))
    lines = feed.shop("order_detail", day).select("order_id", as_long("sku_id").alias("sku_id"))
    return (lines.join(paid, "order_id", "left_semi").join(orders, "order_id").select("user_id", "sku_id")
            .where("user_id is not null and sku_id is not null").distinct())


def sku_similarity(bought: DataFrame) -> DataFrame:
    """``sku_id``, ``other`` and ``similarity``: common buyers over the root of the product of both numbers of buyers."""
    buyers = bought.groupBy("sku_id").agg(F.count("*").alias("n"))
    other = bought.select("user_id", F.col("sku_id").alias("other"))
    pairs = bought.join(other, "user_id").where("sku_id < other").groupBy("sku_id", "other").agg(F.count("*").alias("both"))
    pairs = (pairs.join(buyers, "sku_id").join(buyers.select(F.col("sku_id").alias("other"), F.col("n").alias("m")), "other")
             .select("sku_id", "other", (F.col("both") / F.sqrt(F.col("n") * F.col("m"))).alias("similarity")))
    return pairs.union(pairs.select("other", "sku_id", "similarity"))


def best_of_group(bought: pa.Table, similar: pa.Table, k: int) -> pa.Table:
    """``user_id``, ``sku_id`` and ``score`` of the ``k`` best SKUs of ``similar.other`` that each user hasn't bought."""
    users, sku = bought["user_id"].to_numpy(), bought["sku_id"].to_numpy()
    order = np.argsort(users, kind="stable")
    users, sku = users[order], sku[order]
    by_sku = np.argsort(similar["sku_id"].to_numpy(), kind="stable")
    rows, value = similar["sku_id"].to_numpy()[by_sku], similar["similarity"].to_numpy()[by_sku]
    others, column = np.unique(similar["other"].to_numpy()[by_sku], return_inverse=True)
    first = np.searchsorted(rows, sku)
    size = np.searchsorted(rows, sku, side="right") - first
    names, starts = np.unique(users, return_index=True)
    ends = np.append(starts[1:], len(users))
    cost = np.cumsum(np.add.reduceat(size, starts) + len(others)) if len(users) and len(others) else np.zeros(0, np.int64)
    found, at = [], 0
    while at < len(cost):
        # As many users at once as fit, one at least.
        to = max(at + 1, int(np.searchsorted(cost, (cost[at - 1] if at else 0) + CELLS, side="right")))
        part = slice(starts[at], ends[to - 1])
        line = np.repeat(np.arange(to - at), ends[at:to] - starts[at:to])
        n = size[part]
        entry = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
        score = np.bincount(np.repeat(line, n) * len(others) + column[entry], value[entry], (to - at) * len(others))
        score = score.reshape(to - at, len(others))
        own = np.minimum(np.searchsorted(others, sku[part]), len(others) - 1)
        bought_here = others[own] == sku[part]
        score[line[bought_here], own[bought_here]] = 0
        # Equal rounded scores go by the smaller SKU.
        place = np.floor(score * 1e6 + 0.5).astype(np.int64) * len(others) + np.arange(len(others))[::-1]
        best = np.argpartition(-place, min(k, len(others)) - 1, axis=1)[:, :k]
        scores = np.take_along_axis(score, best, axis=1)
        user, nth = np.nonzero(scores > 0)
        found.append((names[at:to][user], others[best[user, nth]], scores[user, nth]))
        at = to
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("user_id", "sku_id", "score"), columns)))


def recommend(bought: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest ``score`` for each ``user_id`` of ``bought``, among those they haven't bought.

    The score sums the similarity with every SKU that the customer bought. This is
    a product of two sparse matrices, customers by SKUs and SKUs by SKUs. It is
    computed in blocks of customers and candidates, each of bounded size. A block
    returns its best candidates only, so no sum for a customer and a SKU is shuffled.
    """
    ship_package(bought.sparkSession)
    checkpoint_root(bought.sparkSession)
    bought = bought.checkpoint()
    similar = sku_similarity(bought).toDF("sku_id", "other", "similarity").checkpoint()
    crowds, shelves = bought.count() // PURCHASES + 1, similar.count() // SIMILARITIES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    customers = bought.withColumn("crowd", F.pmod(F.xxhash64("user_id"), F.lit(crowds))).withColumn("shelf", every(shelves))
    candidates = similar.withColumn("shelf", F.pmod(F.xxhash64("other"), F.lit(shelves))).withColumn("crowd", every(crowds))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_group(left, right, k)

    found = (customers.groupBy("crowd", "shelf").cogroup(candidates.groupBy("crowd", "shelf"))
             .applyInArrow(best, "user_id long, sku_id long, score double")
             .withColumn("score", F.round("score", 6)).where("score > 0"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "sku_id", "rank", "score")


def sku_recommendations(feed: Feed, day=DEFAULT_RUN_DAY, k: int = 10) -> DataFrame:
    """The ``k`` best SKUs for each customer. All purchases count, also those of popular SKUs and busy customers."""
    return recommend(purchases(feed, day), k)


def sku_recommendations_from(spark, base, day=DEFAULT_RUN_DAY):
    feed = feed_of(spark, base)
    feed.pin(day)
    return sku_recommendations(feed, day)
