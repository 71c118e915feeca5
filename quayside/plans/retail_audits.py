"""Checks and follow-ups across the shop's tables: the money of every order, and users who come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, as_money, biz_day_of_ms, lit_date, shift_day
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.retail_facts import logins
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import Feed

SUCCEEDED = "1602"
PAID_STATES = ("1002", "1004", "1005", "1006")
UNPAID_STATES = ("1001", "1003")


def order_reconciliation(feed: Feed, day) -> DataFrame:
    """Each order's header against its lines, payments and refunds, with the issues found.

    The four tables are stacked and grouped once, so an order that only some of
    them know still gets its row. Null amounts add nothing; null ids are left out.
    """
    def part(table: str, key: str, **values) -> DataFrame:
        rows = feed.shop(table, day)
        return rows.select(as_long(key).alias("order_id"), *[v.alias(k) for k, v in values.items()])

    succeeded = F.col("payment_status") == SUCCEEDED
    parts = [
        part("order_info", "id", known=F.lit(True), order_status=F.col("order_status"), order_amount=as_money("total_amount")),
        part("order_detail", "order_id", line=as_money("split_total_amount")),
        part("payment_info", "order_id", paid=F.when(succeeded, as_money("total_amount")), has_paid=succeeded),
        part("refund_payment", "order_id", refunded=F.when(F.col("refund_status") == SUCCEEDED, as_money("total_amount"))),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("order_id is not null")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(16,2)").alias(f"{name}_amount")

    sums = rows.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.max("order_amount").alias("order_amount"), total("line"),
        total("paid"), total("refunded"), F.coalesce(F.max("known"), F.lit(False)).alias("known"),
        F.coalesce(F.max("has_paid"), F.lit(False)).alias("has_paid"))
    known, paid, amount = F.col("known"), F.col("paid_amount"), F.col("order_amount")
    issues = F.array_compact(F.array(
        F.when(known & ~amount.eqNullSafe(F.col("line_amount")), F.lit("lines")),
        F.when(~known, F.lit("no_order")),
        F.when(known & (paid != 0) & ~paid.eqNullSafe(amount), F.lit("payment")),
        F.when(F.col("refunded_amount") > paid, F.lit("refund")),
        F.when((F.col("order_status").isin(*PAID_STATES) & ~F.col("has_paid"))
               | (F.col("order_status").isin(*UNPAID_STATES) & F.col("has_paid")), F.lit("status"))))
    return sums.select("order_id", "order_status", "order_amount", "line_amount", "paid_amount", "refunded_amount",
                       (paid - F.col("refunded_amount")).cast("decimal(16,2)").alias("net_amount"), issues.alias("issues"))


def user_retention(feed: Feed, records: DataFrame, day) -> DataFrame:
    """Of the users who registered on each of the 30 days before ``day``, how many logged in n days later."""
    users = (feed.shop("user_info", day).select(F.col("id").alias("user_id"), biz_day_of_ms(F.col("create_time")).alias("create_date"))
             .where(F.col("create_date").between(lit_date(shift_day(day, -30)), lit_date(shift_day(day, -1)))))
    active = logins(records, shift_day(day, -29), day).select("user_id", "ds").distinct()
    back = (users.join(active, "user_id").withColumn("retention_day", F.datediff("ds", "create_date"))
            .where("retention_day > 0").groupBy("create_date", "retention_day").agg(F.count("*").alias("returned")))
    days = users.groupBy("create_date").agg(F.count("*").alias("new_user_count")).withColumn(
        "retention_day", F.explode(F.sequence(F.lit(1), F.datediff(lit_date(day), F.col("create_date")))))
    count = F.coalesce("returned", F.lit(0)).cast("bigint")
    return days.join(back, ["create_date", "retention_day"], "left").select(
        lit_date(day).alias("dt"), "create_date", "retention_day", count.alias("retention_count"), "new_user_count",
        (count / F.col("new_user_count")).alias("retention_rate"))


# -- entry points taking (spark, base) ----------------------------------------

def order_reconciliation_from(spark, base, day=DEFAULT_RUN_DAY):
    return order_reconciliation(feed_of(spark, base), day)


def user_retention_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_retention(feed_of(spark, base), log_records(spark, base), day)
