"""Summaries of the parcel warehouse: per organisation, shift and day.

Parcels are collapsed to one row per order (or per order and cargo type)
before grouping, so an order with many cargo rows counts once. A parcel's
organisation is the one whose region is the parcel's sending district (the
district column is a parameter); city and province come from walking the
region tree upwards by parent id. N-day tables are long: one row per
``recent_days`` in (7, 30), built from one pass over the 30-day range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, lit_date, parse_day, shift_day
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.logistics_warehouse import (dim_organ, dim_shift, dim_truck, hub_scans, parcel_milestones,
                                                parcel_ordered, transport_finished)
from quayside.sources.cdc import Feed

ND_PERIODS = (7, 30)


_DERIVED = {"parcel_ordered": parcel_ordered, "parcel_milestones": parcel_milestones,
            "transport_finished": transport_finished, "hub_scans": hub_scans, "dim_organ": dim_organ,
            "dim_shift": dim_shift, "dim_truck": dim_truck}


def _t(feed: Feed, day, name: str) -> DataFrame:
    """A fact or dimension the summaries read: the table a load already wrote for
    this day when the feed carries it (``feed.derived``), else computed from the feed."""
    written = getattr(feed, "derived", {}).get((name, str(day)))
    return written if written is not None else _DERIVED[name](feed, day)


def _regions(feed: Feed, day) -> DataFrame:
    return feed.tms("base_region_info", day).select(as_long("id").alias("rid"), as_long("parent_id").alias("rparent"),
                                                    F.col("name").alias("rname"))


def attach_organisation(df: DataFrame, feed: Feed, day, district_col: str = "sender_district_id",
                        with_province: bool = True) -> DataFrame:
    """Organisation of each parcel by district, with city and province from the region tree.

    Parcels whose district has no organisation are dropped (inner join).
    """
    org = feed.tms("base_organ", day).select(as_long("id").alias("org_id"), "org_name",
                                              as_long("region_id").alias("_org_region"))
    reg = _regions(feed, day)
    district = reg.select(F.col("rid").alias("_d"), F.col("rparent").alias("city_id"))
    city = reg.select(F.col("rid").alias("_c"), F.col("rname").alias("city_name"), F.col("rparent").alias("province_id"))
    prov = reg.select(F.col("rid").alias("_p"), F.col("rname").alias("province_name"))
    j = df.join(org, df[district_col] == org["_org_region"])
    j = j.join(district, j["_org_region"] == district["_d"], "left").join(city, F.col("city_id") == city["_c"], "left")
    if with_province:
        j = j.join(prov, F.col("province_id") == prov["_p"], "left")
    return j.drop("_org_region", "_d", "_c", "_p")


def _nd(daily: DataFrame, day, keys: list[str], measures: list[str]) -> DataFrame:
    """7- and 30-day sums of a daily table, one row per key and period present in the range."""
    d = parse_day(day)
    rows = daily.where(F.col("ds").between(lit_date(shift_day(d, -29)), lit_date(d)))
    tags = F.array(*[F.when(F.col("ds") >= lit_date(shift_day(d, -(n - 1))), F.lit(n)) for n in ND_PERIODS])
    x = rows.withColumn("recent_days", F.explode(F.array_compact(tags)))
    out = x.groupBy(*keys, "recent_days").agg(*[F.sum(m).cast(dict(daily.dtypes)[m]).alias(m) for m in measures])
    return out.select(*keys, F.col("recent_days").cast("int"), *measures, lit_date(d).alias("ds"))


# -- parcels ordered -----------------------------------------------------------

ORG_CITY = ["org_id", "org_name", "city_id", "city_name"]
ORG_CITY_PROV = ORG_CITY + ["province_id", "province_name"]


def org_cargo_order_days(feed: Feed, day, district_col: str = "sender_district_id") -> DataFrame:
    ordered = _t(feed, day, "parcel_ordered")
    per = ordered.groupBy("ds", "order_id", "cargo_type", "cargo_type_name", district_col).agg(
        F.max("amount").alias("amount"))
    j = attach_organisation(per, feed, day, district_col, with_province=False)
    return j.groupBy("ds", *ORG_CITY, "cargo_type", "cargo_type_name").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(16,2)").alias("order_amount"))


def org_cargo_order_1d(feed: Feed, day, district_col: str = "sender_district_id") -> DataFrame:
    d = org_cargo_order_days(feed, day, district_col).where(F.col("ds") == lit_date(day))
    return d.select(*ORG_CITY, "cargo_type", "cargo_type_name", "order_count", "order_amount", "ds")


def org_cargo_order_nd(feed: Feed, day) -> DataFrame:
    return _nd(org_cargo_order_days(feed, day), day, ORG_CITY + ["cargo_type", "cargo_type_name"],
               ["order_count", "order_amount"])


# -- milestones per organisation ---------------------------------------------------

def _milestone(feed: Feed, day, name: str) -> DataFrame:
    return _t(feed, day, "parcel_milestones").where(F.col("milestone") == name)


def org_pickup_days(feed: Feed, day, district_col: str = "sender_district_id") -> DataFrame:
    m = _milestone(feed, day, "picked_up")
    per = m.groupBy("ds", "order_id", district_col).agg(F.max("amount").alias("amount"))
    j = attach_organisation(per, feed, day, district_col)
    return j.groupBy("ds", *ORG_CITY_PROV).agg(F.count(F.lit(1)).alias("order_count"),
                                               F.sum("amount").cast("decimal(16,2)").alias("order_amount"))


def org_pickup_1d(feed: Feed, day) -> DataFrame:
    d = org_pickup_days(feed, day).where(F.col("ds") == lit_date(day))
    return d.select(*ORG_CITY_PROV, "order_count", "order_amount", "ds")


def org_pickup_nd(feed: Feed, day) -> DataFrame:
    return _nd(org_pickup_days(feed, day), day, ORG_CITY_PROV, ["order_count", "order_amount"])


def dispatch_days(feed: Feed, day) -> DataFrame:
    m = _milestone(feed, day, "dispatched")
    per = m.groupBy("ds", "order_id").agg(F.max("amount").alias("amount"))
    return per.groupBy("ds").agg(F.count(F.lit(1)).alias("order_count"),
                                 F.sum("amount").cast("decimal(16,2)").alias("order_amount"))


def _one_row(df: DataFrame, day) -> DataFrame:
    """Totals of a daily table as one row (zeros when empty)."""
    out = df.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
                 F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(16,2)").alias("order_amount"))
    return out.withColumn("ds", lit_date(day))


def dispatch_1d(feed: Feed, day) -> DataFrame:
    return _one_row(dispatch_days(feed, day).where(F.col("ds") == lit_date(day)), day)


def dispatch_nd(feed: Feed, day) -> DataFrame:
    d = parse_day(day)
    daily = dispatch_days(feed, day)
    rows = []
    for n in ND_PERIODS:
        part = _one_row(daily.where(F.col("ds").between(lit_date(shift_day(d, -(n - 1))), lit_date(d))), d)
        rows.append(part.select(F.lit(n).alias("recent_days"), "order_count", "order_amount", "ds"))
    return rows[0].unionByName(rows[1])


def dispatch_td(feed: Feed, day) -> DataFrame:
    return _one_row(dispatch_days(feed, day).where(F.col("ds") <= lit_date(day)), day)


def transfer_finished_td(feed: Feed, day) -> DataFrame:
    m = _milestone(feed, day, "transfer_finished").where(F.col("ds") <= lit_date(day))
    per = m.groupBy("order_id").agg(F.max("amount").alias("amount"))
    out = per.agg(F.count(F.lit(1)).alias("order_count"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(16,2)").alias("order_amount"))
    return out.withColumn("ds", lit_date(day))


def org_delivered_days(feed: Feed, day, district_col: str = "sender_district_id") -> DataFrame:
    m = _milestone(feed, day, "delivered").select("ds", "order_id", district_col).distinct()
    j = attach_organisation(m, feed, day, district_col)
    return j.groupBy("ds", *ORG_CITY_PROV).agg(F.countDistinct("order_id").alias("order_count"))


def org_delivered_1d(feed: Feed, day) -> DataFrame:
    d = org_delivered_days(feed, day).where(F.col("ds") == lit_date(day))
    return d.select(*ORG_CITY_PROV, "order_count", "ds")


def org_delivered_nd(feed: Feed, day) -> DataFrame:
    return _nd(org_delivered_days(feed, day), day, ORG_CITY_PROV, ["order_count"])


# -- hub sort scans ----------------------------------------------------------------

ORG_SORT_KEYS = ["org_id", "org_name", "org_level", "city_id", "city_name", "province_id", "province_name"]


def org_sort_days(feed: Feed, day) -> DataFrame:
    scans = _t(feed, day, "hub_scans").where(F.col("scan_kind") == "sort")
    org = _t(feed, day, "dim_organ").select(F.col("id").alias("_org"), "org_name", "org_level", "region_id")
    reg = _regions(feed, day)
    j = scans.join(org, scans["org_id"] == org["_org"], "left")
    up = reg.select(F.col("rid").alias("_r"), F.col("rparent").alias("_rparent"))
    j = j.join(up, F.col("region_id") == up["_r"], "left")
    city_id = F.when(F.col("org_level") == 1, F.col("region_id")).otherwise(F.col("_rparent"))
    j = j.withColumn("city_id", city_id)
    city = reg.select(F.col("rid").alias("_c"), F.col("rname").alias("city_name"), F.col("rparent").alias("province_id"))
    prov = reg.select(F.col("rid").alias("_p"), F.col("rname").alias("province_name"))
    j = j.join(city, F.col("city_id") == city["_c"], "left").join(prov, F.col("province_id") == prov["_p"], "left")
    return j.groupBy("ds", *ORG_SORT_KEYS).agg(F.count(F.lit(1)).alias("sort_count"))


def org_sort_1d(feed: Feed, day) -> DataFrame:
    d = org_sort_days(feed, day).where(F.col("ds") == lit_date(day))
    return d.select(*ORG_SORT_KEYS, "sort_count", "ds")


def org_sort_nd(feed: Feed, day) -> DataFrame:
    return _nd(org_sort_days(feed, day), day, ORG_SORT_KEYS, ["sort_count"])


# -- transport -------------------------------------------------------------------

def org_truck_type_transport_1d(feed: Feed, day) -> DataFrame:
    t = _t(feed, day, "transport_finished").where(F.col("ds") == lit_date(day))
    truck = _t(feed, day, "dim_truck").select(F.col("id").alias("_truck"), "truck_model_type", "truck_model_type_name")
    org = _t(feed, day, "dim_organ").select(F.col("id").alias("_org"), "org_name")
    j = t.join(truck, t["truck_id"] == truck["_truck"], "left").join(org, t["start_org_id"] == org["_org"], "left")
    out = j.groupBy(F.col("start_org_id").alias("org_id"), "org_name", "truck_model_type", "truck_model_type_name").agg(
        F.count(F.lit(1)).alias("trans_finish_count"),
        F.sum("actual_distance").cast("decimal(16,2)").alias("trans_finish_distance"),
        F.sum("finish_dur_sec").cast("bigint").alias("trans_finish_dur_sec"))
    return out.withColumn("ds", lit_date(day))


def shift_transport_nd(feed: Feed, day) -> DataFrame:
    d = parse_day(day)
    t = _t(feed, day, "transport_finished").where(F.col("ds").between(lit_date(shift_day(d, -29)), lit_date(d)))
    tags = F.array(*[F.when(F.col("ds") >= lit_date(shift_day(d, -(n - 1))), F.lit(n)) for n in ND_PERIODS])
    x = t.withColumn("recent_days", F.explode(F.array_compact(tags)))
    late = F.col("actual_end_time") > (F.col("actual_start_time") + F.make_dt_interval(mins=F.col("estimated_time")))
    per = x.groupBy("shift_id", "recent_days").agg(
        F.count(F.lit(1)).alias("trans_finish_count"),
        F.sum("actual_distance").cast("decimal(16,2)").alias("trans_finish_distance"),
        F.sum("finish_dur_sec").cast("bigint").alias("trans_finish_dur_sec"),
        F.sum("order_num").cast("bigint").alias("trans_finish_order_count"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("trans_finish_delay_count"))
    org = _t(feed, day, "dim_organ").select(F.col("id").alias("_org"), "org_level", "region_id")
    reg = _regions(feed, day).select(F.col("rid").alias("_r"), F.col("rparent").alias("_rparent"))
    shift = _t(feed, day, "dim_shift").select(F.col("id").alias("_shift"), "line_id", "line_name", "driver1_emp_id",
                                        "driver2_emp_id", F.col("truck_id").alias("_shift_truck"), "start_org_id")
    truck = _t(feed, day, "dim_truck").select(F.col("id").alias("_truck"), "truck_model_type")
    j = (per.join(shift, per["shift_id"] == shift["_shift"], "left")
         .join(org, F.col("start_org_id") == org["_org"], "left").join(reg, F.col("region_id") == reg["_r"], "left")
         .join(truck, F.col("_shift_truck") == truck["_truck"], "left"))
    city = F.when(F.col("org_level") == 1, F.col("region_id")).otherwise(F.col("_rparent"))
    return j.select("shift_id", F.col("recent_days").cast("int"), city.alias("city_id"), "line_id", "line_name",
                    "driver1_emp_id", "driver2_emp_id", "truck_model_type", "trans_finish_count",
                    "trans_finish_distance", "trans_finish_dur_sec", "trans_finish_order_count",
                    "trans_finish_delay_count", lit_date(d).alias("ds"))


SUMMARIES = {
    "org_cargo_order_1d": org_cargo_order_1d, "org_cargo_order_nd": org_cargo_order_nd,
    "org_pickup_1d": org_pickup_1d, "org_pickup_nd": org_pickup_nd, "dispatch_1d": dispatch_1d,
    "dispatch_nd": dispatch_nd, "dispatch_td": dispatch_td, "transfer_finished_td": transfer_finished_td,
    "org_truck_type_transport_1d": org_truck_type_transport_1d, "shift_transport_nd": shift_transport_nd,
    "org_delivered_1d": org_delivered_1d, "org_delivered_nd": org_delivered_nd,
    "org_sort_1d": org_sort_1d, "org_sort_nd": org_sort_nd,
}


def _run(fn):
    def run(spark, base, day=DEFAULT_RUN_DAY):
        return fn(feed_of(spark, base), day)
    run.__name__ = f"{fn.__name__}_from"
    run.__doc__ = fn.__doc__
    return run


org_cargo_order_1d_from = _run(org_cargo_order_1d)
org_cargo_order_nd_from = _run(org_cargo_order_nd)
org_pickup_1d_from = _run(org_pickup_1d)
org_pickup_nd_from = _run(org_pickup_nd)
dispatch_1d_from = _run(dispatch_1d)
dispatch_nd_from = _run(dispatch_nd)
dispatch_td_from = _run(dispatch_td)
transfer_finished_td_from = _run(transfer_finished_td)
org_truck_type_transport_1d_from = _run(org_truck_type_transport_1d)
shift_transport_nd_from = _run(shift_transport_nd)
org_delivered_1d_from = _run(org_delivered_1d)
org_delivered_nd_from = _run(org_delivered_nd)
org_sort_1d_from = _run(org_sort_1d)
org_sort_nd_from = _run(org_sort_nd)
