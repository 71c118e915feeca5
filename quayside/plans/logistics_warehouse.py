"""Parcel carrier warehouse: dimensions, row history, parcel facts and hub scans.

Inputs are the carrier (``tms``) tables of the change feed, live rows only
(``is_deleted = '0'``). Time text in the carrier tables is UTC; days are
business days (UTC+8). Every function here is the *first-load* form: it reads
all changes up to the end of run day D. The daily forms in
``quayside.plans.logistics_jobs`` merge day D's changes into D-1's output and
agree with these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.masking import CARRIER_EMAIL, CARRIER_PHONE, first_char_star, md5_if_matches, md5_text
from quayside.functions.time import (OPEN_END, as_long, as_money, biz_day_of_ts, day_end_ms, days_to_date,
                                     flexible_utc_to_ts, lit_date, ms_to_ts)
from quayside.plans.common import DEFAULT_RUN_DAY, FEED_SQL, day_sql, feed_of, state_sql
from quayside.sources.cdc import Feed

# Parcel milestones and the status code that marks each.
MILESTONES = {"paid": "60020", "picked_up": "60030", "dispatched": "60050", "transfer_finished": "60060",
              "delivered": "60070", "signed": "60080", "cancelled": "60999"}
CLOSING_STATUSES = ("60080", "60999")


def _dic(feed: Feed, day) -> DataFrame:
    """Carrier dictionary: code (its id) to name."""
    return feed.tms("base_dic", day).select(F.col("id").alias("code"), F.col("name"))


def _decode(df: DataFrame, dic: DataFrame, code_col: str, name_col: str) -> DataFrame:
    d = dic.select(F.col("code").alias(f"_{name_col}_code"), F.col("name").alias(name_col))
    return df.join(d, df[code_col] == d[f"_{name_col}_code"], "left").drop(f"_{name_col}_code")


# -- dimensions ------------------------------------------------------------------

def dim_complex(feed: Feed, day) -> DataFrame:
    cx = feed.tms("base_complex", day)
    reg = feed.tms("base_region_info", day)
    prov = reg.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"))
    city = reg.select(F.col("id").alias("_cid"), F.col("name").alias("city_name"))
    cour = feed.tms("express_courier_complex", day).select(F.col("complex_id").alias("_cx"), "courier_emp_id")
    j = (cx.join(prov, cx["province_id"] == prov["_pid"]).join(city, cx["city_id"] == city["_cid"])
         .join(cour, cx["id"] == cour["_cx"], "left"))
    return j.select(as_long("id").alias("id"), "complex_name", as_long("courier_emp_id").alias("courier_emp_id"),
                    as_long("province_id").alias("province_id"), "province_name", as_long("city_id").alias("city_id"),
                    "city_name", as_long("district_id").alias("district_id"), "district_name", lit_date(day).alias("ds"))


def dim_organ(feed: Feed, day) -> DataFrame:
    org = feed.tms("base_organ", day)
    reg = feed.tms("base_region_info", day).select(F.col("id").alias("_rid"), F.col("name").alias("region_name"),
                                                   F.col("dict_code").alias("region_code"))
    parent = org.select(F.col("id").alias("_parent"), F.col("org_name").alias("org_parent_name"))
    j = org.join(reg, org["region_id"] == reg["_rid"], "left").join(parent, org["org_parent_id"] == parent["_parent"], "left")
    return j.select(as_long("id").alias("id"), "org_name", as_long("org_level").alias("org_level"),
                    as_long("region_id").alias("region_id"), "region_name", "region_code",
                    as_long("org_parent_id").alias("org_parent_id"), "org_parent_name", lit_date(day).alias("ds"))


def dim_region(feed: Feed, day) -> DataFrame:
    r = feed.tms("base_region_info", day)
    return r.select(as_long("id").alias("id"), as_long("parent_id").alias("parent_id"), "name", "dict_code",
                    "short_name", lit_date(day).alias("ds"))


def dim_courier(feed: Feed, day) -> DataFrame:
    c = feed.tms("express_courier", day)
    org = feed.tms("base_organ", day).select(F.col("id").alias("_org"), "org_name")
    dic = _dic(feed, day).select(F.col("code").alias("_t"), F.col("name").alias("express_type_name"))
    j = c.join(org, c["org_id"] == org["_org"]).join(dic, c["express_type"] == dic["_t"])
    return j.select(as_long("id").alias("id"), as_long("emp_id").alias("emp_id"), as_long("org_id").alias("org_id"),
                    "org_name", md5_text("working_phone").alias("working_phone"), "express_type", "express_type_name",
                    lit_date(day).alias("ds"))


def dim_shift(feed: Feed, day) -> DataFrame:
    s = feed.tms("line_base_shift", day)
    line = feed.tms("line_base_info", day).select(
        F.col("id").alias("_line"), F.col("name").alias("line_name"), "line_no", "line_level", "org_id",
        "transport_line_type_id", "start_org_id", "end_org_id", "pair_line_id", "distance", "cost", "estimated_time")
    dic = _dic(feed, day).select(F.col("code").alias("_t"), F.col("name").alias("transport_line_type_name"))
    j = s.join(line, s["line_id"] == line["_line"]).join(dic, F.col("transport_line_type_id") == dic["_t"])
    return j.select(
        as_long("id").alias("id"), "shift_name", as_long("line_id").alias("line_id"), "line_name", "line_no",
        "line_level", as_long("org_id").alias("org_id"), "transport_line_type_id", "transport_line_type_name",
        as_long("start_org_id").alias("start_org_id"), as_long("end_org_id").alias("end_org_id"),
        as_long("pair_line_id").alias("pair_line_id"), as_money("distance").alias("distance"),
        as_money("cost").alias("cost"), as_long("estimated_time").alias("estimated_time"), "start_time",
        as_long("driver1_emp_id").alias("driver1_emp_id"), as_long("driver2_emp_id").alias("driver2_emp_id"),
        as_long("truck_id").alias("truck_id"), as_long("pair_shift_id").alias("pair_shift_id"), lit_date(day).alias("ds"))


def _ms_date(c) -> Column:
    return biz_day_of_ts(ms_to_ts(c))


def dim_truck_driver(feed: Feed, day) -> DataFrame:
    d = feed.tms("truck_driver", day)
    org = feed.tms("base_organ", day).select(F.col("id").alias("_org"), "org_name")
    team = feed.tms("truck_team", day).select(F.col("id").alias("_team"), F.col("name").alias("team_name"))
    j = d.join(org, d["org_id"] == org["_org"]).join(team, d["team_id"] == team["_team"])
    return j.select(as_long("id").alias("id"), as_long("emp_id").alias("emp_id"), as_long("org_id").alias("org_id"),
                    "org_name", as_long("team_id").alias("team_id"), "team_name", "license_type",
                    _ms_date("init_license_date").alias("init_license_date"), _ms_date("expire_date").alias("expire_date"),
                    "license_no", "is_enabled", lit_date(day).alias("ds"))


def dim_truck(feed: Feed, day) -> DataFrame:
    t = feed.tms("truck_info", day)
    team = feed.tms("truck_team", day).select(F.col("id").alias("_team"), F.col("name").alias("team_name"), "team_no",
                                               F.col("org_id").alias("team_org_id"), "manager_emp_id")
    org = feed.tms("base_organ", day).select(F.col("id").alias("_org"), "org_name")
    model = feed.tms("truck_model", day).select(
        F.col("id").alias("_model"), F.col("model_name").alias("truck_model_name"),
        F.col("model_type").alias("truck_model_type"), F.col("model_no").alias("truck_model_no"),
        F.col("brand").alias("truck_brand"), "truck_weight", "load_weight", "total_weight", "eev", "boxcar_len",
        "boxcar_wd", "boxcar_hg", "max_speed", "oil_vol")
    dic = _dic(feed, day)
    mt = dic.select(F.col("code").alias("_mt"), F.col("name").alias("truck_model_type_name"))
    br = dic.select(F.col("code").alias("_br"), F.col("name").alias("truck_brand_name"))
    j = (t.join(team, t["team_id"] == team["_team"]).join(org, F.col("team_org_id") == org["_org"])
         .join(model, t["truck_model_id"] == model["_model"]).join(mt, F.col("truck_model_type") == mt["_mt"])
         .join(br, F.col("truck_brand") == br["_br"]))
    return j.select(
        as_long("id").alias("id"), as_long("team_id").alias("team_id"), "team_name", "team_no",
        as_long("team_org_id").alias("org_id"), "org_name", as_long("manager_emp_id").alias("manager_emp_id"),
        md5_text("truck_no").alias("truck_no"), as_long("truck_model_id").alias("truck_model_id"), "truck_model_name",
        "truck_model_type", "truck_model_type_name", "truck_model_no", "truck_brand", "truck_brand_name",
        as_money("truck_weight").alias("truck_weight"), as_money("load_weight").alias("load_weight"),
        as_money("total_weight").alias("total_weight"), "eev", as_money("boxcar_len").alias("boxcar_len"),
        as_money("boxcar_wd").alias("boxcar_wd"), as_money("boxcar_hg").alias("boxcar_hg"),
        as_long("max_speed").alias("max_speed"), as_long("oil_vol").alias("oil_vol"), "device_gps_id", "engine_no",
        _ms_date("license_registration_date").alias("license_registration_date"),
        _ms_date("license_last_check_date").alias("license_last_check_date"),
        _ms_date("license_expire_date").alias("license_expire_date"), "is_enabled", lit_date(day).alias("ds"))


# -- row history (SCD2) -------------------------------------------------------------

def history_versions(feed: Feed, table: str, day) -> DataFrame:
    """Day-end versions of a carrier table with validity dates.

    ``start_date`` is the day a version became current (the creation day for a
    row's first version), ``end_date`` the day before the next version, or
    ``9999-12-31`` while current. A version marked deleted ends the previous
    one and is not itself kept. Only the last change of a day counts.
    """
    from pyspark.sql import Window
    v = feed.day_versions("tms", table, day)
    first = Window.partitionBy("row_key").orderBy("start_day")
    v = v.withColumn("_rank", F.row_number().over(first))
    created = biz_day_of_ts(flexible_utc_to_ts(F.col("create_time")))
    start = F.when(F.col("_rank") == 1, F.least(created, F.col("start_day"))).otherwise(F.col("start_day"))
    return (v.where(F.col("is_deleted") == "0").withColumn("start_date", start)
            .withColumn("end_date", F.col("end_day")).drop("_rank", "start_day", "end_day"))


def scd2_tms_user(feed: Feed, day) -> DataFrame:
    v = history_versions(feed, "user_info", day)
    return v.select(
        as_long("id").alias("id"), "login_name", "nick_name", md5_text("passwd").alias("passwd"),
        md5_text("real_name").alias("real_name"), md5_if_matches("phone_num", CARRIER_PHONE).alias("phone_num"),
        md5_if_matches("email", CARRIER_EMAIL).alias("email"), "user_level", days_to_date("birthday").alias("birthday"),
        "gender", "start_date", "end_date", F.col("end_date").alias("ds"))


def scd2_user_address(feed: Feed, day) -> DataFrame:
    v = history_versions(feed, "user_address", day)
    return v.select(
        as_long("id").alias("id"), as_long("user_id").alias("user_id"),
        md5_if_matches("phone", CARRIER_PHONE).alias("phone"), as_long("province_id").alias("province_id"),
        as_long("city_id").alias("city_id"), as_long("district_id").alias("district_id"),
        as_long("complex_id").alias("complex_id"), "address", "is_default", "start_date", "end_date",
        F.col("end_date").alias("ds"))


# -- parcel facts ------------------------------------------------------------------

PARCEL_COLUMNS = ["order_no", "status", "collect_type", "user_id", "receiver_province_id", "receiver_city_id",
                  "receiver_district_id", "receiver_name", "sender_province_id", "sender_city_id",
                  "sender_district_id", "sender_name", "payment_type", "cargo_num", "amount",
                  "estimate_arrive_time", "distance"]


def _cargo(feed: Feed, day) -> DataFrame:
    c = feed.tms("order_cargo", day)
    return c.select(F.col("id").alias("cargo_id"), F.col("order_id").alias("cargo_order_id"), "cargo_type",
                    "volume_length", "volume_width", "volume_height", "weight",
                    F.col("create_time").alias("cargo_create_time"))


def _parcel_rows(cargo: DataFrame, parcels: DataFrame, dic: DataFrame) -> DataFrame:
    """Cargo joined to its parcel image, codes decoded, names masked."""
    j = cargo.join(parcels, cargo["cargo_order_id"] == parcels["parcel_id"])
    for code, name in (("cargo_type", "cargo_type_name"), ("status", "status_name"),
                       ("collect_type", "collect_type_name"), ("payment_type", "payment_type_name")):
        j = _decode(j, dic, code, name)
    return j


def _parcel_select(j: DataFrame) -> list[Column]:
    return [
        as_long("cargo_id").alias("id"), as_long("cargo_order_id").alias("order_id"), "cargo_type", "cargo_type_name",
        as_long("volume_length").alias("volume_length"), as_long("volume_width").alias("volume_width"),
        as_long("volume_height").alias("volume_height"), as_money("weight").alias("weight"), "order_no", "status",
        "status_name", "collect_type", "collect_type_name", as_long("user_id").alias("user_id"),
        as_long("receiver_province_id").alias("receiver_province_id"),
        as_long("receiver_city_id").alias("receiver_city_id"),
        as_long("receiver_district_id").alias("receiver_district_id"),
        first_char_star("receiver_name").alias("receiver_name"),
        as_long("sender_province_id").alias("sender_province_id"), as_long("sender_city_id").alias("sender_city_id"),
        as_long("sender_district_id").alias("sender_district_id"), first_char_star("sender_name").alias("sender_name"),
        "payment_type", "payment_type_name", as_long("cargo_num").alias("cargo_num"), as_money("amount").alias("amount"),
        ms_to_ts("estimate_arrive_time").alias("estimate_arrive_time"), as_money("distance").alias("distance")]


def _parcel_state(feed: Feed, day) -> DataFrame:
    p = feed.tms("order_info", day)
    return p.select(F.col("id").alias("parcel_id"), *PARCEL_COLUMNS)


def parcel_ordered(feed: Feed, day) -> DataFrame:
    j = _parcel_rows(_cargo(feed, day), _parcel_state(feed, day), _dic(feed, day))
    order_time = flexible_utc_to_ts(F.col("cargo_create_time"))
    return j.select(*_parcel_select(j), order_time.alias("order_time"), biz_day_of_ts(order_time).alias("ds"))


def status_changes(feed: Feed, day) -> DataFrame:
    """Parcel changes that set a new status: inserts and snapshot reads with a
    status, and updates whose before image shows a different status."""
    ch = feed.changes("tms", "order_info").where(F.col("ts_ms") < F.lit(day_end_ms(day)))
    new_status = F.col("after")["status"]
    moved = (F.col("op").isin("c", "r") |
             ((F.col("op") == "u") & F.map_contains_key(F.coalesce(F.col("before"), F.create_map()), F.lit("status"))
              & ~F.col("before")["status"].eqNullSafe(new_status)))
    return ch.where(F.col("after").isNotNull() & moved & (F.col("after")["is_deleted"] == "0"))


def parcel_milestones(feed: Feed, day) -> DataFrame:
    codes = F.create_map(*[x for name, code in MILESTONES.items() for x in (F.lit(code), F.lit(name))])
    ch = status_changes(feed, day).withColumn("milestone", codes[F.col("after")["status"]]) \
        .where(F.col("milestone").isNotNull())
    first = (ch.groupBy(F.col("row_key").alias("parcel_id"), "milestone")
             .agg(F.min_by("after", F.struct("ts_ms", "msg_offset")).alias("after")))
    parcels = first.select("parcel_id", "milestone", *[F.col("after")[c].alias(c) for c in PARCEL_COLUMNS],
                           F.col("after")["update_time"].alias("_update_time"))
    j = _parcel_rows(_cargo(feed, day), parcels, _dic(feed, day))
    t = flexible_utc_to_ts(F.col("_update_time"))
    return j.select(*_parcel_select(j), "milestone", t.alias("milestone_time"), biz_day_of_ts(t).alias("ds"))


def parcel_process(feed: Feed, day) -> DataFrame:
    closing = (status_changes(feed, day).where(F.col("after")["status"].isin(*CLOSING_STATUSES))
               .groupBy(F.col("row_key").alias("_closed_id"))
               .agg(F.min_by(F.col("after")["update_time"], F.struct("ts_ms", "msg_offset")).alias("_close")))
    j = _parcel_rows(_cargo(feed, day), _parcel_state(feed, day), _dic(feed, day))
    j = j.join(closing, j["parcel_id"] == closing["_closed_id"], "left")
    close = F.when(F.col("status").isin(*CLOSING_STATUSES), flexible_utc_to_ts(F.col("_close")))
    return j.select(*_parcel_select(j), flexible_utc_to_ts(F.col("cargo_create_time")).alias("order_time"),
                    close.alias("close_time"),
                    F.coalesce(biz_day_of_ts(close), F.lit(OPEN_END).cast("date")).alias("ds"))


def transport_finished(feed: Feed, day) -> DataFrame:
    t = feed.tms("transport_task", day).where(F.col("actual_end_time").isNotNull())
    shift = dim_shift(feed, day).select(F.col("id").alias("_shift"), "estimated_time")
    j = t.join(shift, t["shift_id"] == shift["_shift"], "left")
    start, end = as_long("actual_start_time"), as_long("actual_end_time")
    return j.select(
        as_long("id").alias("id"), as_long("shift_id").alias("shift_id"), as_long("line_id").alias("line_id"),
        as_long("start_org_id").alias("start_org_id"), as_long("end_org_id").alias("end_org_id"),
        as_long("driver1_emp_id").alias("driver1_emp_id"), first_char_star("driver1_name").alias("driver1_name"),
        as_long("driver2_emp_id").alias("driver2_emp_id"), first_char_star("driver2_name").alias("driver2_name"),
        as_long("truck_id").alias("truck_id"), md5_text("truck_no").alias("truck_no"),
        as_long("order_num").alias("order_num"), ms_to_ts("actual_start_time").alias("actual_start_time"),
        ms_to_ts("actual_end_time").alias("actual_end_time"), as_money("actual_distance").alias("actual_distance"),
        ((end - start) / 1000).cast("bigint").alias("finish_dur_sec"), "estimated_time",
        biz_day_of_ts(ms_to_ts("actual_end_time")).alias("ds"))


def hub_scans(feed: Feed, day) -> DataFrame:
    b = feed.tms("order_org_bound", day)
    kinds = F.array(
        F.struct(F.lit("inbound").alias("k"), F.col("inbound_time").alias("t"), F.col("inbound_emp_id").alias("e")),
        F.struct(F.lit("sort").alias("k"), F.col("sort_time").alias("t"), F.col("sorter_emp_id").alias("e")),
        F.struct(F.lit("outbound").alias("k"), F.col("outbound_time").alias("t"), F.col("outbound_emp_id").alias("e")))
    x = b.select("id", "order_id", "org_id", F.explode(kinds).alias("s")).where(F.col("s.t").isNotNull())
    t = flexible_utc_to_ts(F.col("s.t"))
    return x.select(as_long("id").alias("id"), as_long("order_id").alias("order_id"), as_long("org_id").alias("org_id"),
                    F.col("s.k").alias("scan_kind"), t.alias("scan_time"), as_long("s.e").alias("emp_id"),
                    biz_day_of_ts(t).alias("ds"))


# -- entry points taking (spark, base) ----------------------------------------

def _run(fn):
    def run(spark, base, day=DEFAULT_RUN_DAY):
        return fn(feed_of(spark, base), day)
    run.__name__ = f"{fn.__name__}_from"
    run.__doc__ = fn.__doc__
    return run


dim_complex_from = _run(dim_complex)
dim_organ_from = _run(dim_organ)
dim_region_from = _run(dim_region)
dim_courier_from = _run(dim_courier)
dim_shift_from = _run(dim_shift)
dim_truck_driver_from = _run(dim_truck_driver)
dim_truck_from = _run(dim_truck)
scd2_tms_user_from = _run(scd2_tms_user)
scd2_user_address_from = _run(scd2_user_address)
parcel_ordered_from = _run(parcel_ordered)
parcel_milestones_from = _run(parcel_milestones)
parcel_process_from = _run(parcel_process)
transport_finished_from = _run(transport_finished)
hub_scans_from = _run(hub_scans)


# -- reference SQL (DuckDB) for the default run day ----------------------------------------


_D = DEFAULT_RUN_DAY


def _tms(table: str) -> str:
    return state_sql(table, db="tms")


TRANSPORT_FINISHED_SQL = f"""
with {FEED_SQL}, t as {_tms('transport_task')}, s as {_tms('line_base_shift')}, l as {_tms('line_base_info')},
d as {_tms('base_dic')},
shift as (select s.a['id'] id, cast(l.a['estimated_time'] as bigint) estimated_time from s
          join l on s.a['line_id'] = l.a['id'] join d on l.a['transport_line_type_id'] = d.a['id']
          where s.a['is_deleted'] = '0' and l.a['is_deleted'] = '0' and d.a['is_deleted'] = '0')
select cast(t.a['id'] as bigint) id, cast(t.a['shift_id'] as bigint) shift_id, cast(t.a['line_id'] as bigint) line_id,
  cast(t.a['start_org_id'] as bigint) start_org_id, cast(t.a['end_org_id'] as bigint) end_org_id,
  cast(t.a['driver1_emp_id'] as bigint) driver1_emp_id,
  case when t.a['driver1_name'] is not null then substr(t.a['driver1_name'], 1, 1) || '*' end driver1_name,
  cast(t.a['driver2_emp_id'] as bigint) driver2_emp_id,
  case when t.a['driver2_name'] is not null then substr(t.a['driver2_name'], 1, 1) || '*' end driver2_name,
  cast(t.a['truck_id'] as bigint) truck_id, md5(t.a['truck_no']) truck_no, cast(t.a['order_num'] as bigint) order_num,
  epoch_ms(cast(t.a['actual_start_time'] as bigint)) actual_start_time,
  epoch_ms(cast(t.a['actual_end_time'] as bigint)) actual_end_time,
  cast(t.a['actual_distance'] as decimal(16,2)) actual_distance,
  cast(trunc((cast(t.a['actual_end_time'] as bigint) - cast(t.a['actual_start_time'] as bigint)) / 1000.0) as bigint)
    finish_dur_sec,
  shift.estimated_time, {day_sql("t.a['actual_end_time']")} ds
from t left join shift on t.a['shift_id'] = shift.id
where t.a['is_deleted'] = '0' and t.a['actual_end_time'] is not null
"""

HUB_SCANS_SQL = f"""
with {FEED_SQL}, b as (select * from {_tms('order_org_bound')} where a['is_deleted'] = '0'),
s as (select a, 'inbound' k, a['inbound_time'] t, a['inbound_emp_id'] e from b
      union all select a, 'sort', a['sort_time'], a['sorter_emp_id'] from b
      union all select a, 'outbound', a['outbound_time'], a['outbound_emp_id'] from b)
select cast(a['id'] as bigint) id, cast(a['order_id'] as bigint) order_id, cast(a['org_id'] as bigint) org_id,
  k scan_kind, epoch_ms(cast(t as bigint)) scan_time, cast(e as bigint) emp_id, {day_sql('t')} ds
from s where t is not null
"""

DIM_ORGAN_SQL = f"""
with {FEED_SQL}, o as (select * from {_tms('base_organ')} where a['is_deleted'] = '0'),
r as (select * from {_tms('base_region_info')} where a['is_deleted'] = '0')
select cast(o.a['id'] as bigint) id, o.a['org_name'] org_name, cast(o.a['org_level'] as bigint) org_level,
  cast(o.a['region_id'] as bigint) region_id, r.a['name'] region_name, r.a['dict_code'] region_code,
  cast(o.a['org_parent_id'] as bigint) org_parent_id, p.a['org_name'] org_parent_name, date '{_D}' ds
from o left join r on o.a['region_id'] = r.a['id'] left join o p on o.a['org_parent_id'] = p.a['id']
"""
