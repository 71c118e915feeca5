"""The whole retail warehouse for a range of days, each layer reading what the one below wrote.

Only dimensions and facts touch the change feed and the behaviour log, which are read
once and set apart by source table and by day for all that follows. Summaries
read the day partitions of dimensions and facts, reports those of all three, so
a report over 30 days costs 30 small partitions instead of 30 days of changes.

Some results need days before the range. Their partitions are built first, all
missing days of a table in one pass; those that an earlier run wrote are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import lit_date, parse_day, shift_day
from quayside.operators.tables import DAY_COUNT_SCHEMA, overwrite_partitions, read_partitions, replace_table, write_together
from quayside.plans import retail_reports as reports
from quayside.plans import retail_summaries as sums
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.retail_facts import order_lines
from quayside.plans.retail_jobs import daily_dimension_tables, daily_fact_tables
from quayside.session import scratch_dir
from quayside.sources import storage
from quayside.sources.app_logs import log_records, page_records_by_day
from quayside.sources.cdc import Feed

LOOK_BACK = 30


class Warehouse:
    """Day partitions of the warehouse's tables under one folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self._schemas: dict[str, object] = {}

    @staticmethod
    def partition_column(name: str) -> str:
        """The order flow's own ``ds`` is the day an order ended; each run's whole table is kept by run day."""
        return "run_day" if name == "fact_trade_flow" else "ds"

    def write(self, name: str, df: DataFrame, day=None) -> int:
        """Write the partitions that ``df`` has rows for; ``day`` names the partition if ``df`` doesn't."""
        column = self.partition_column(name)
        if column not in df.columns:
            df = df.withColumn(column, lit_date(day))
        self._schemas[name] = df.schema
        return overwrite_partitions(df, f"{self.out_dir}/{name}", column)

    def write_layer(self, layer: dict[str, DataFrame], day) -> list[tuple]:
        """Write one day's tables that don't read each other; name, day and row count of each."""
        counts = write_together(layer, lambda name, df: self.write(name, df, day))
        return [(name, day, n) for name, n in counts.items()]

    def read(self, name: str, first, last=None) -> DataFrame:
        """Rows of the partitions from ``first`` to ``last``; none if nothing was written."""
        return read_partitions(self.spark, f"{self.out_dir}/{name}", self._schemas[name], first, last or first,
                               self.partition_column(name))

    def write_missing(self, name: str, df: DataFrame, first, last) -> None:
        """Write those days of ``df`` that have no partition yet."""
        there = set(storage.child_names(self.spark, f"{self.out_dir}/{name}"))
        days, d = [], parse_day(first)
        while d <= parse_day(last):
            if f"ds={d}" not in there:
                days.append(d)
            d = parse_day(shift_day(d, 1))
        self._schemas[name] = df.schema
        if days:
            # Rows of a day come together, in one file unless there are too many for it.
            overwrite_partitions(df.where(F.col("ds").isin(days)).hint("rebalance", F.col("ds")), f"{self.out_dir}/{name}")


def _write_earlier_days(tables: Warehouse, feed: Feed, records: DataFrame, first) -> None:
    """Summaries of the days before ``first`` that results from ``first`` on look back to."""
    start, end = shift_day(first, 1 - LOOK_BACK), shift_day(first, -1)
    lines = order_lines(feed, start, end).persist()
    per_sku = sums.orders_by_user_and_sku(lines)
    attributes = sums.sku_attributes_on(feed, per_sku.where(F.col("sku_id").isNotNull()), end)
    per_sku = per_sku.join(attributes, ["sku_id", "ds"], "left").select(
        "user_id", "sku_id", *sums.SKU_ATTRS, *[f"{m}_1d" for m in sums.ORDER_MEASURES], "ds")
    tables.write_missing("user_sku_order_1d", per_sku, start, end)
    tables.write_missing("user_order_1d", sums.orders_by_user(lines), start, end)
    tables.write_missing("session_page_view_1d", sums.session_page_views(records, start, end), start, end)
    tables.write_missing("user_login_td", sums.user_login_td(records, end), end, end)
    lines.unpersist()


def summaries_of(tables: Warehouse, day) -> dict[str, DataFrame]:
    """The day's summaries by name, from written dimensions and facts, and the logins also from the day before."""
    lines, views = tables.read("fact_order_detail", day), tables.read("page_view_log", day)
    sku = tables.read("dim_sku", day)
    return {
        "user_sku_order_1d": sums.sku_orders_by_user(lines, sku),
        "user_order_1d": sums.orders_by_user(lines),
        "user_cart_add_1d": sums.cart_adds_by_user(tables.read("fact_cart_add", day)),
        "user_payment_1d": sums.payments_by_user(tables.read("fact_pay_success", day)),
        "province_order_1d": sums.orders_by_province(lines, tables.read("dim_province", day)),
        "user_coupon_used_1d": sums.coupons_by_user(tables.read("fact_coupon_used", day), tables.read("dim_coupon", day)),
        "sku_favor_add_1d": sums.favors_by_sku(tables.read("fact_favor_add", day), sku),
        "session_page_view_1d": sums.views_by_session(views),
        "visitor_page_view_1d": sums.views_by_visitor(views),
        "user_login_td": sums.login_history(tables.read("user_login_td", shift_day(day, -1)),
                                            tables.read("fact_user_login", day), day),
    }


def _month_of_orders(tables: Warehouse, day):
    """The last 30 days of ``user_sku_order_1d``, and what adds a SKU's attributes to a summary of them."""
    daily = tables.read("user_sku_order_1d", shift_day(day, 1 - LOOK_BACK), day)
    return daily, sums.attributes_of(daily, tables.read("dim_sku", day), day)


def period_summaries_of(tables: Warehouse, day) -> dict[str, DataFrame]:
    daily, attributes = _month_of_orders(tables, day)
    return {"user_sku_order_nd": sums.sku_order_periods(daily, day, attributes).withColumn("ds", lit_date(day))}


def reports_of(tables: Warehouse, day) -> dict[str, DataFrame]:
    """The thirteen reports of the day by name, from written partitions only."""
    daily, attributes = _month_of_orders(tables, day)
    month, week = shift_day(day, 1 - LOOK_BACK), shift_day(day, -6)
    logins = tables.read("user_login_td", day)
    return {
        "traffic_stats_by_channel": reports.traffic_of(tables.read("session_page_view_1d", month, day), day),
        "page_path": reports.paths_of(tables.read("page_view_log", day), day),
        "user_change": reports.user_change_of(logins, tables.read("user_login_td", shift_day(day, -1)), day),
        "user_stats": reports.user_stats_of(logins, day),
        "user_action_funnel": reports.funnel_of(*[tables.read(name, day) for name in (
            "visitor_page_view_1d", "user_cart_add_1d", "user_order_1d", "user_payment_1d")], day),
        "consecutive_order_users": reports.order_streaks_of(tables.read("user_order_1d", week, day), day),
        "repeat_purchase_by_brand": reports.repeat_purchase_of(sums.sku_order_periods(daily, day, attributes), day),
        "order_stats_by_brand": reports.order_stats_of(daily, day, reports.BRAND, attributes),
        "order_stats_by_category": reports.order_stats_of(daily, day, reports.CATEGORY, attributes),
        "cart_top_skus_by_category": reports.cart_top_of(tables.read("fact_cart_snapshot", day),
                                                         tables.read("dim_sku", day), day),
        "favor_top_skus_by_brand": reports.favor_top_of(tables.read("sku_favor_add_1d", day), day),
        "order_to_pay_interval": reports.pay_interval_of(tables.read("fact_trade_flow", day), day),
        "coupon_stats": reports.coupon_stats_of(tables.read("user_coupon_used_1d", day), day),
    }


def retail_backfill(spark: SparkSession, base: str, out_dir: str, first, last) -> DataFrame:
    """Write all tables for every day from ``first`` to ``last``; one row per table and day with its row count.

    A rerun of a day replaces that day's partitions and no other's. An empty
    result leaves its table untouched; a failed write stops the run.
    """
    tables, inputs_dir = Warehouse(spark, out_dir), scratch_dir(spark, "retail-inputs")
    feed = feed_of(spark, base).by_table("shop", f"{inputs_dir}/changes")
    records = page_records_by_day(log_records(spark, base), last, f"{inputs_dir}/pages")
    _write_earlier_days(tables, feed, records, first)
    counts = []
    day = parse_day(first)
    while day <= parse_day(last):
        feed.pin(day)
        try:
            inputs = daily_dimension_tables(spark, feed, day)
            counts.append(("dim_date", day, replace_table(inputs.pop("dim_date"), f"{out_dir}/dim_date")))
            inputs |= daily_fact_tables(feed, records, day)
            counts += tables.write_layer(inputs, day)
        finally:
            feed.unpin()
        for layer in (summaries_of, period_summaries_of, reports_of):
            counts += tables.write_layer(layer(tables, day), day)
        day = parse_day(shift_day(day, 1))
    return spark.createDataFrame(counts, DAY_COUNT_SCHEMA)


def retail_backfill_from(spark, base, first="2026-12-30", last=DEFAULT_RUN_DAY):
    return retail_backfill(spark, base, scratch_dir(spark, "retail-warehouse"), first, last)
