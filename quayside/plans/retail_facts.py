"""Fact layer of the retail warehouse.

Facts take the day-D partitions of the shop tables. A row is "of D" when its
named time falls on D in UTC+8. The order-line, cart-add, favourite and
coupon facts accept a day range: each row is then taken from the version of its
source row that was current at the end of its own event day, which is the same
as running the one-day fact for every day of the range, in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import (OPEN_END, as_long, as_money, biz_day_of_ms, lit_date, ms_to_ts)
from quayside.plans.common import DEFAULT_RUN_DAY, FEED_SQL, day_sql, feed_of, state_sql
from quayside.sources.app_logs import log_records, page_records
from quayside.sources.cdc import Feed


def _as_of_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """Join ``right``'s day versions valid on the left row's ``ds``."""
    cond = ((left[left_key] == right[right_key]) & (left["ds"] >= right["_start"]) & (left["ds"] <= right["_end"]))
    return left.join(right, cond, how).drop(right[right_key]).drop("_start", "_end")


def _versions(feed: Feed, table: str, first_day, last_day, cols: dict[str, str]) -> DataFrame:
    v = feed.versions_between("shop", table, first_day, last_day)
    return v.select(*[F.col(src).alias(dst) for src, dst in cols.items()],
                    F.col("start_day").alias("_start"), F.col("end_day").alias("_end"))


def order_lines(feed: Feed, first_day, last_day) -> DataFrame:
    """Order-line facts of every day in the range (``ds`` = the line's create day)."""
    lines = feed.event_rows("shop", "order_detail", biz_day_of_ms(F.col("create_time")), first_day, last_day)
    lines = lines.select("id", "order_id", "sku_id", "sku_num", "order_price", "create_time", "split_total_amount",
                         "split_activity_amount", "split_coupon_amount", "ds")
    orders = _versions(feed, "order_info", first_day, last_day,
                       {"id": "o_id", "user_id": "user_id", "province_id": "province_id"})
    acts = _versions(feed, "order_detail_activity", first_day, last_day,
                     {"order_detail_id": "a_detail", "activity_id": "activity_id", "activity_rule_id": "activity_rule_id"})
    cps = _versions(feed, "order_detail_coupon", first_day, last_day,
                    {"order_detail_id": "c_detail", "coupon_id": "coupon_id"})
    j = _as_of_join(lines, orders, "order_id", "o_id")
    j = _as_of_join(j, acts, "id", "a_detail")
    j = _as_of_join(j, cps, "id", "c_detail")
    zero = F.lit(0).cast("decimal(16,2)")
    return j.select(
        as_long("id").alias("id"), as_long("order_id").alias("order_id"), as_long("user_id").alias("user_id"),
        as_long("sku_id").alias("sku_id"), as_long("province_id").alias("province_id"),
        as_long("activity_id").alias("activity_id"), as_long("activity_rule_id").alias("activity_rule_id"),
        as_long("coupon_id").alias("coupon_id"), F.col("ds").alias("date_id"),
        ms_to_ts("create_time").alias("create_time"), as_long("sku_num").alias("sku_num"),
        (as_long("sku_num") * as_money("order_price")).cast("decimal(16,2)").alias("split_original_amount"),
        F.coalesce(as_money("split_activity_amount"), zero).alias("split_activity_amount"),
        F.coalesce(as_money("split_coupon_amount"), zero).alias("split_coupon_amount"),
        as_money("split_total_amount").alias("split_total_amount"), "ds")


def fact_order_detail(feed: Feed, day) -> DataFrame:
    return order_lines(feed, day, day)


def cart_adds(feed: Feed, first_day, last_day) -> DataFrame:
    c = feed.event_rows("shop", "cart_info", biz_day_of_ms(F.col("create_time")), first_day, last_day)
    return c.select(as_long("id").alias("id"), as_long("user_id").alias("user_id"), as_long("sku_id").alias("sku_id"),
                    F.col("ds").alias("date_id"), ms_to_ts("create_time").alias("create_time"),
                    as_long("sku_num").alias("sku_num"), "ds")


def fact_cart_add(feed: Feed, day) -> DataFrame:
    return cart_adds(feed, day, day)


def fact_pay_success(feed: Feed, day, payment_filter=None) -> DataFrame:
    """Lines of orders whose payment callback falls on D.

    There is no status filter by default; ``payment_filter`` (a column
    predicate over ``payment_info``) may add one.
    """
    pay = feed.shop("payment_info", day)
    if payment_filter is not None:
        pay = pay.where(payment_filter)
    pay = pay.where(biz_day_of_ms(F.col("callback_time")) == lit_date(day)).select(
        F.col("order_id").alias("p_order"), F.col("payment_type").alias("payment_type_code"),
        F.col("callback_time").alias("cb"))
    lines = feed.shop("order_detail", day)
    orders = feed.shop("order_info", day).select(F.col("id").alias("o_id"), "user_id", "province_id")
    acts = feed.shop("order_detail_activity", day).select(
        F.col("order_detail_id").alias("a_detail"), "activity_id", "activity_rule_id")
    cps = feed.shop("order_detail_coupon", day).select(F.col("order_detail_id").alias("c_detail"), "coupon_id")
    dic = feed.dictionary(day, "11").select(F.col("dic_code").alias("payment_type_code"),
                                            F.col("dic_name").alias("payment_type_name"))
    j = (lines.join(pay, lines["order_id"] == pay["p_order"])
         .join(orders, lines["order_id"] == orders["o_id"], "left")
         .join(acts, lines["id"] == acts["a_detail"], "left")
         .join(cps, lines["id"] == cps["c_detail"], "left")
         .join(dic, "payment_type_code", "left"))
    zero = F.lit(0).cast("decimal(16,2)")
    return j.select(
        as_long("id").alias("id"), as_long("order_id").alias("order_id"), as_long("user_id").alias("user_id"),
        as_long("sku_id").alias("sku_id"), as_long("province_id").alias("province_id"),
        as_long("activity_id").alias("activity_id"), as_long("activity_rule_id").alias("activity_rule_id"),
        as_long("coupon_id").alias("coupon_id"), "payment_type_code", "payment_type_name",
        lit_date(day).alias("date_id"), ms_to_ts("cb").alias("callback_time"), as_long("sku_num").alias("sku_num"),
        (as_long("sku_num") * as_money("order_price")).cast("decimal(16,2)").alias("split_original_amount"),
        F.coalesce(as_money("split_activity_amount"), zero).alias("split_activity_amount"),
        F.coalesce(as_money("split_coupon_amount"), zero).alias("split_coupon_amount"),
        as_money("split_total_amount").alias("split_payment_amount"), lit_date(day).alias("ds"))


def fact_cart_snapshot(feed: Feed, day) -> DataFrame:
    c = feed.shop("cart_info", day).where(F.col("is_ordered") == "0")
    return c.select(as_long("id").alias("id"), as_long("user_id").alias("user_id"), as_long("sku_id").alias("sku_id"),
                    "sku_name", as_long("sku_num").alias("sku_num"), lit_date(day).alias("ds"))


def fact_trade_flow(feed: Feed, day) -> DataFrame:
    orders = feed.shop("order_info", day)
    pay = (feed.shop("payment_info", day).groupBy(F.col("order_id").alias("p_order"))
           .agg(F.min_by(F.struct("callback_time", "total_amount"),
                         F.struct(F.col("callback_time").isNull(), as_long("callback_time"))).alias("p")))
    fin = (feed.shop("order_status_log", day).where(F.col("order_status") == "1004")
           .groupBy(F.col("order_id").alias("f_order")).agg(F.min(as_long("operate_time")).alias("finish_ms")))
    j = (orders.join(pay, orders["id"] == pay["p_order"], "left")
         .join(fin, orders["id"] == fin["f_order"], "left"))
    finish = F.timestamp_millis(F.col("finish_ms"))
    return j.select(
        as_long("id").alias("order_id"), as_long("user_id").alias("user_id"), as_long("province_id").alias("province_id"),
        ms_to_ts("create_time").alias("order_time"), ms_to_ts("p.callback_time").alias("payment_time"),
        finish.alias("finish_time"), as_money("original_total_amount").alias("original_amount"),
        as_money("activity_reduce_amount").alias("activity_reduce_amount"),
        as_money("coupon_reduce_amount").alias("coupon_reduce_amount"), as_money("total_amount").alias("total_amount"),
        F.coalesce(as_money("p.total_amount"), F.lit(0).cast("decimal(16,2)")).alias("payment_amount"),
        F.coalesce(biz_day_of_ms(F.col("finish_ms")), F.lit(OPEN_END).cast("date")).alias("ds"))


def coupon_takes(feed: Feed, first_day, last_day) -> DataFrame:
    c = feed.event_rows("shop", "coupon_use", biz_day_of_ms(F.col("get_time")), first_day, last_day)
    return c.select(as_long("id").alias("id"), as_long("coupon_id").alias("coupon_id"),
                    as_long("user_id").alias("user_id"), as_long("order_id").alias("order_id"),
                    F.col("ds").alias("date_id"), ms_to_ts("get_time").alias("get_time"),
                    ms_to_ts("used_time").alias("payment_time"), "ds")


def fact_coupon_used(feed: Feed, day) -> DataFrame:
    return coupon_takes(feed, day, day)


def favor_adds(feed: Feed, first_day, last_day) -> DataFrame:
    f = feed.event_rows("shop", "favor_info", biz_day_of_ms(F.col("create_time")), first_day, last_day)
    return f.select(as_long("id").alias("id"), as_long("user_id").alias("user_id"), as_long("sku_id").alias("sku_id"),
                    F.col("ds").alias("date_id"), ms_to_ts("create_time").alias("create_time"), "ds")


def fact_favor_add(feed: Feed, day) -> DataFrame:
    return favor_adds(feed, day, day)


# -- facts from the behaviour log ----------------------------------------------

PAGE_VIEW_COLUMNS = ["session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel",
                     "province_id", "user_id", "page_id", "last_page_id", "page_item", "page_item_type",
                     "during_time", "view_time"]


def page_views(records: DataFrame, first_day, last_day) -> DataFrame:
    """Page records of every day in the range, with ``ds`` = the record's day."""
    pages = page_records(records).where(F.col("day").between(lit_date(first_day), lit_date(last_day)))
    return pages.select(*PAGE_VIEW_COLUMNS, "ts", F.col("day").alias("ds"))


def page_view_log(records: DataFrame, day) -> DataFrame:
    return page_views(records, day, day).select(*PAGE_VIEW_COLUMNS, "ds")


def fact_user_register(feed: Feed, records: DataFrame, day) -> DataFrame:
    users = feed.shop("user_info", day).where(biz_day_of_ms(F.col("create_time")) == lit_date(day))
    pv = page_views(records, day, day).where(F.col("user_id").isNotNull())
    first = pv.groupBy("user_id").agg(F.min_by(
        F.struct("channel", "province_id", "version_code", "mid_id", "brand", "model", "operate_system"),
        F.struct("ts", "mid_id", "session_id")).alias("f"))
    j = users.join(first, users["id"] == first["user_id"], "left")
    return j.select(as_long("id").alias("user_id"), lit_date(day).alias("date_id"),
                    ms_to_ts("create_time").alias("create_time"), "f.channel", "f.province_id", "f.version_code",
                    "f.mid_id", "f.brand", "f.model", "f.operate_system", lit_date(day).alias("ds"))


def logins(records: DataFrame, first_day, last_day) -> DataFrame:
    """Login facts of every day in the range: per session and day, its first page record with a user id."""
    pv = page_views(records, first_day, last_day).where(F.col("user_id").isNotNull())
    first = pv.groupBy("session_id", "ds").agg(F.min_by(
        F.struct("user_id", "ts", "channel", "province_id", "version_code", "mid_id", "brand", "model",
                 "operate_system"), F.struct("ts", "page_id")).alias("f"))
    return first.select("session_id", "f.user_id", F.col("ds").alias("date_id"),
                        F.timestamp_millis("f.ts").alias("login_time"), "f.channel", "f.province_id",
                        "f.version_code", "f.mid_id", "f.brand", "f.model", "f.operate_system", "ds")


def fact_user_login(records: DataFrame, day) -> DataFrame:
    return logins(records, day, day)


# -- entry points taking (spark, base) ----------------------------------------

def fact_cart_add_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_cart_add(feed_of(spark, base), day)


def fact_order_detail_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_order_detail(feed_of(spark, base), day)


def fact_pay_success_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_pay_success(feed_of(spark, base), day)


def fact_cart_snapshot_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_cart_snapshot(feed_of(spark, base), day)


def fact_trade_flow_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_trade_flow(feed_of(spark, base), day)


def fact_coupon_used_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_coupon_used(feed_of(spark, base), day)


def fact_favor_add_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_favor_add(feed_of(spark, base), day)


def page_view_log_from(spark, base, day=DEFAULT_RUN_DAY):
    return page_view_log(log_records(spark, base), day)


def fact_user_register_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_user_register(feed_of(spark, base), log_records(spark, base), day)


def fact_user_login_from(spark, base, day=DEFAULT_RUN_DAY):
    return fact_user_login(log_records(spark, base), day)


# -- reference SQL (DuckDB) for the default run day ----------------------------------------

def _line_columns(line: str, date: str) -> str:
    return f"""cast({line}.a['id'] as bigint) id, cast({line}.a['order_id'] as bigint) order_id,
  cast(oi.a['user_id'] as bigint) user_id, cast({line}.a['sku_id'] as bigint) sku_id,
  cast(oi.a['province_id'] as bigint) province_id, cast(oda.a['activity_id'] as bigint) activity_id,
  cast(oda.a['activity_rule_id'] as bigint) activity_rule_id, cast(odc.a['coupon_id'] as bigint) coupon_id"""


_D = DEFAULT_RUN_DAY

FACT_ORDER_DETAIL_SQL = f"""
with {FEED_SQL},
od as {state_sql('order_detail')}, oi as {state_sql('order_info')},
oda as {state_sql('order_detail_activity')}, odc as {state_sql('order_detail_coupon')}
select {_line_columns('od', _D)}, date '{_D}' date_id, epoch_ms(cast(od.a['create_time'] as bigint)) create_time,
  cast(od.a['sku_num'] as bigint) sku_num,
  cast(cast(od.a['sku_num'] as bigint) * cast(od.a['order_price'] as decimal(16,2)) as decimal(16,2)) split_original_amount,
  coalesce(cast(od.a['split_activity_amount'] as decimal(16,2)), 0) split_activity_amount,
  coalesce(cast(od.a['split_coupon_amount'] as decimal(16,2)), 0) split_coupon_amount,
  cast(od.a['split_total_amount'] as decimal(16,2)) split_total_amount, date '{_D}' ds
from od left join oi on od.a['order_id'] = oi.a['id']
left join oda on od.a['id'] = oda.a['order_detail_id'] left join odc on od.a['id'] = odc.a['order_detail_id']
where {day_sql("od.a['create_time']")} = date '{_D}'
"""

FACT_CART_ADD_SQL = f"""
with {FEED_SQL}, c as {state_sql('cart_info')}
select cast(a['id'] as bigint) id, cast(a['user_id'] as bigint) user_id, cast(a['sku_id'] as bigint) sku_id,
  date '{_D}' date_id, epoch_ms(cast(a['create_time'] as bigint)) create_time, cast(a['sku_num'] as bigint) sku_num,
  date '{_D}' ds
from c where {day_sql("a['create_time']")} = date '{_D}'
"""

FACT_FAVOR_ADD_SQL = f"""
with {FEED_SQL}, f as {state_sql('favor_info')}
select cast(a['id'] as bigint) id, cast(a['user_id'] as bigint) user_id, cast(a['sku_id'] as bigint) sku_id,
  date '{_D}' date_id, epoch_ms(cast(a['create_time'] as bigint)) create_time, date '{_D}' ds
from f where {day_sql("a['create_time']")} = date '{_D}'
"""

FACT_COUPON_USED_SQL = f"""
with {FEED_SQL}, c as {state_sql('coupon_use')}
select cast(a['id'] as bigint) id, cast(a['coupon_id'] as bigint) coupon_id, cast(a['user_id'] as bigint) user_id,
  cast(a['order_id'] as bigint) order_id, date '{_D}' date_id, epoch_ms(cast(a['get_time'] as bigint)) get_time,
  epoch_ms(cast(a['used_time'] as bigint)) payment_time, date '{_D}' ds
from c where {day_sql("a['get_time']")} = date '{_D}'
"""

FACT_CART_SNAPSHOT_SQL = f"""
with {FEED_SQL}, c as {state_sql('cart_info')}
select cast(a['id'] as bigint) id, cast(a['user_id'] as bigint) user_id, cast(a['sku_id'] as bigint) sku_id,
  a['sku_name'] sku_name, cast(a['sku_num'] as bigint) sku_num, date '{_D}' ds
from c where a['is_ordered'] = '0'
"""

FACT_PAY_SUCCESS_SQL = f"""
with {FEED_SQL},
od as {state_sql('order_detail')}, oi as {state_sql('order_info')},
oda as {state_sql('order_detail_activity')}, odc as {state_sql('order_detail_coupon')},
p as {state_sql('payment_info')}, dic as {state_sql('base_dic', key='dic_code')}
select {_line_columns('od', _D)}, p.a['payment_type'] payment_type_code, dic.a['dic_name'] payment_type_name,
  date '{_D}' date_id, epoch_ms(cast(p.a['callback_time'] as bigint)) callback_time, cast(od.a['sku_num'] as bigint) sku_num,
  cast(cast(od.a['sku_num'] as bigint) * cast(od.a['order_price'] as decimal(16,2)) as decimal(16,2)) split_original_amount,
  coalesce(cast(od.a['split_activity_amount'] as decimal(16,2)), 0) split_activity_amount,
  coalesce(cast(od.a['split_coupon_amount'] as decimal(16,2)), 0) split_coupon_amount,
  cast(od.a['split_total_amount'] as decimal(16,2)) split_payment_amount, date '{_D}' ds
from od join p on od.a['order_id'] = p.a['order_id']
left join oi on od.a['order_id'] = oi.a['id']
left join oda on od.a['id'] = oda.a['order_detail_id'] left join odc on od.a['id'] = odc.a['order_detail_id']
left join dic on dic.a['parent_code'] = '11' and dic.a['dic_code'] = p.a['payment_type']
where {day_sql("p.a['callback_time']")} = date '{_D}'
"""

# Log records in DuckDB: distinct lines that are JSON objects, with typed fields.
LOG_RECORDS_SQL = """
recs as (
  select json_extract_string(line, '$.common.sid') session_id, json_extract_string(line, '$.common.mid') mid_id,
    json_extract_string(line, '$.common.ba') brand, json_extract_string(line, '$.common.md') model,
    json_extract_string(line, '$.common.os') operate_system, json_extract_string(line, '$.common.vc') version_code,
    json_extract_string(line, '$.common.ch') channel, json_extract_string(line, '$.common.ar') province_id,
    json_extract_string(line, '$.common.uid') user_id, json_extract_string(line, '$.page.page_id') page_id,
    json_extract_string(line, '$.page.last_page_id') last_page_id, json_extract_string(line, '$.page.item') page_item,
    json_extract_string(line, '$.page.item_type') page_item_type,
    case when json_type(line, '$.page.during_time') in ('UBIGINT', 'BIGINT')
         then cast(json_extract_string(line, '$.page.during_time') as bigint) end during_time,
    case when json_type(line, '$.ts') in ('UBIGINT', 'BIGINT') then cast(json_extract_string(line, '$.ts') as bigint) end ts,
    json_type(line, '$.page') = 'OBJECT' has_page
  from (select distinct line from app_log_lines
        where line is not null and json_valid(line) and json_type(line) = 'OBJECT'))"""

PAGE_VIEW_LOG_SQL = f"""
with {LOG_RECORDS_SQL}
select session_id, mid_id, brand, model, operate_system, version_code, channel, province_id, user_id, page_id,
  last_page_id, page_item, page_item_type, during_time, epoch_ms(ts) view_time, date '{_D}' ds
from recs where has_page and {day_sql('ts')} = date '{_D}'
"""

FACT_USER_LOGIN_SQL = f"""
with {LOG_RECORDS_SQL},
p as (select * from recs where has_page and user_id is not null and {day_sql('ts')} = date '{_D}')
select session_id, arg_min(user_id, (ts, page_id)) user_id, date '{_D}' date_id, epoch_ms(min(ts)) login_time,
  arg_min(channel, (ts, page_id)) channel, arg_min(province_id, (ts, page_id)) province_id,
  arg_min(version_code, (ts, page_id)) version_code, arg_min(mid_id, (ts, page_id)) mid_id,
  arg_min(brand, (ts, page_id)) brand, arg_min(model, (ts, page_id)) model,
  arg_min(operate_system, (ts, page_id)) operate_system, date '{_D}' ds
from p group by session_id
"""
