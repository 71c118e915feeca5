"""Dimension layer of the retail warehouse, one function per dimension table.

Every input is its day-D partition: the state of the source table at the end
of run day D (UTC+8), read from the change feed. Small code tables (dictionary,
regions, categories) are joined by key; Spark's adaptive execution turns those
joins into broadcasts once it sees their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.masking import first_char_star, mask_email, mask_phone
from quayside.functions.time import OPEN_END, as_long, as_money, biz_day_of_ms, days_to_date, lit_date, ms_to_ts
from quayside.plans.common import DEFAULT_RUN_DAY, FEED_SQL, feed_of, state_sql
from quayside.sources.cdc import Feed
from quayside.sources.tables import read_table


def dim_sku(feed: Feed, day) -> DataFrame:
    sku = feed.shop("sku_info", day)
    spu = feed.shop("spu_info", day).select(F.col("id").alias("spu_id"), "spu_name")
    c3 = feed.shop("base_category3", day).select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"),
                                                 F.col("category2_id"))
    c2 = feed.shop("base_category2", day).select(F.col("id").alias("category2_id"), F.col("name").alias("category2_name"),
                                                 F.col("category1_id"))
    c1 = feed.shop("base_category1", day).select(F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    tm = feed.shop("base_trademark", day).select(F.col("id").alias("tm_id"), "tm_name")
    attrs = (feed.shop("sku_attr_value", day)
             .groupBy(F.col("sku_id").alias("id"))
             .agg(F.array_sort(F.collect_set(F.struct("attr_id", "value_id", "attr_name", "value_name"))).alias("attrs")))
    sale = (feed.shop("sku_sale_attr_value", day)
            .groupBy(F.col("sku_id").alias("id"))
            .agg(F.array_sort(F.collect_set(F.struct("sale_attr_id", F.col("sale_attr_value_id"), "sale_attr_name",
                                                     "sale_attr_value_name"))).alias("sale_attrs")))
    j = (sku.join(spu, "spu_id", "left").join(c3, "category3_id", "left").join(c2, "category2_id", "left")
         .join(c1, "category1_id", "left").join(tm, "tm_id", "left").join(attrs, "id", "left").join(sale, "id", "left"))
    return j.select(
        as_long("id").alias("id"), as_money("price").alias("price"), "sku_name", "sku_desc",
        as_money("weight").alias("weight"), (F.col("is_sale") == "1").alias("is_sale"),
        as_long("spu_id").alias("spu_id"), "spu_name",
        as_long("category3_id").alias("category3_id"), "category3_name",
        as_long("category2_id").alias("category2_id"), "category2_name",
        as_long("category1_id").alias("category1_id"), "category1_name",
        as_long("tm_id").alias("tm_id"), "tm_name", "attrs", "sale_attrs",
        ms_to_ts("create_time").alias("create_time"), lit_date(day).alias("ds"))


def _rule_text(kind, amount_type, num_type, flat_type, last_kind: str) -> F.Column:
    """Benefit rule text: spend X save Y, buy N at a discount, and a flat rule."""
    t = F.col(kind)
    spend = F.concat(F.lit("满"), F.col("condition_amount"), F.lit("元减"), F.col("benefit_amount"), F.lit("元"))
    buy_n = F.concat(F.lit("满"), F.col("condition_num"), F.lit("件打"), F.col("benefit_discount"), F.lit(" 折"))
    if last_kind == "save":
        flat = F.concat(F.lit("减"), F.col("benefit_amount"), F.lit("元"))
    else:
        flat = F.concat(F.lit("打"), F.col("benefit_discount"), F.lit("折"))
    return F.when(t == amount_type, spend).when(t == num_type, buy_n).when(t == flat_type, flat)


def dim_coupon(feed: Feed, day) -> DataFrame:
    c = feed.shop("coupon_info", day)
    types = feed.dictionary(day, "32").select(F.col("dic_code").alias("coupon_type"), F.col("dic_name").alias("coupon_type_name"))
    ranges = feed.dictionary(day, "33").select(F.col("dic_code").alias("range_type"), F.col("dic_name").alias("range_type_name"))
    j = c.join(types, "coupon_type", "left").join(ranges, "range_type", "left")
    return j.select(
        as_long("id").alias("id"), "coupon_name", "coupon_type", "coupon_type_name",
        as_money("condition_amount").alias("condition_amount"), as_long("condition_num").alias("condition_num"),
        as_long("activity_id").alias("activity_id"), as_money("benefit_amount").alias("benefit_amount"),
        as_money("benefit_discount").alias("benefit_discount"),
        _rule_text("coupon_type", "3201", "3202", "3203", "save").alias("benefit_rule"),
        ms_to_ts("create_time").alias("create_time"), "range_type", "range_type_name",
        as_long("limit_num").alias("limit_num"), as_long("taken_count").alias("taken_count"),
        ms_to_ts("start_time").alias("start_time"), ms_to_ts("end_time").alias("end_time"),
        ms_to_ts("operate_time").alias("operate_time"), ms_to_ts("expire_time").alias("expire_time"),
        lit_date(day).alias("ds"))


def dim_activity(feed: Feed, day) -> DataFrame:
    rule = feed.shop("activity_rule", day)
    info = feed.shop("activity_info", day).select(
        F.col("id").alias("info_id"), "activity_name", "activity_desc", "start_time", "end_time")
    dic = feed.dictionary(day, "31").select(F.col("dic_code").alias("activity_type"),
                                            F.col("dic_name").alias("activity_type_name"))
    j = rule.join(info, rule["activity_id"] == info["info_id"], "left").join(dic, "activity_type", "left")
    return j.select(
        as_long("id").alias("activity_rule_id"), as_long("info_id").alias("activity_id"), "activity_name",
        F.col("activity_type").alias("activity_type_code"), "activity_type_name", "activity_desc",
        ms_to_ts("start_time").alias("start_time"), ms_to_ts("end_time").alias("end_time"),
        ms_to_ts("create_time").alias("create_time"),
        as_money("condition_amount").alias("condition_amount"), as_long("condition_num").alias("condition_num"),
        as_money("benefit_amount").alias("benefit_amount"), as_money("benefit_discount").alias("benefit_discount"),
        _rule_text("activity_type", "3101", "3102", "3103", "discount").alias("benefit_rule"),
        as_long("benefit_level").alias("benefit_level"), lit_date(day).alias("ds"))


def dim_province(feed: Feed, day) -> DataFrame:
    p = feed.shop("base_province", day)
    r = feed.shop("base_region", day).select(F.col("id").alias("region_id"), "region_name")
    j = p.join(r, "region_id", "left")
    return j.select(as_long("id").alias("id"), F.col("name").alias("province_name"), "area_code", "iso_code",
                    "iso_3166_2", as_long("region_id").alias("region_id"), "region_name", lit_date(day).alias("ds"))


def dim_promotion_pos(feed: Feed, day) -> DataFrame:
    p = feed.shop("promotion_pos", day)
    return p.select(as_long("id").alias("id"), "pos_location", "pos_type", "promotion_type",
                    ms_to_ts("create_time").alias("create_time"), ms_to_ts("operate_time").alias("operate_time"),
                    lit_date(day).alias("ds"))


def dim_promotion_refer(feed: Feed, day) -> DataFrame:
    p = feed.shop("promotion_refer", day)
    return p.select(as_long("id").alias("id"), "refer_name", ms_to_ts("create_time").alias("create_time"),
                    ms_to_ts("operate_time").alias("operate_time"), lit_date(day).alias("ds"))


def dim_date(spark: SparkSession, day) -> DataFrame:
    """Calendar of the run day's year: one row per date."""
    return _calendar(spark.range(1).select(lit_date(day).alias("run_day")))


def _calendar(run_day: DataFrame) -> DataFrame:
    start = F.trunc("run_day", "year")
    dates = run_day.select(F.explode(F.sequence(start, F.date_sub(F.add_months(start, 12), 1))).alias("date_id"))
    return dates.select(
        "date_id", F.year("date_id").alias("year"), F.quarter("date_id").alias("quarter"), F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"), F.weekofyear("date_id").alias("week_id"),
        (F.weekday("date_id") + 1).alias("week_day"))


def dim_user_zip(feed: Feed, day) -> DataFrame:
    """First load of the user history: masked users valid from D, open-ended."""
    u = feed.shop("user_info", day)
    return u.select(
        as_long("id").alias("id"), "login_name", "nick_name", first_char_star("name").alias("name"),
        mask_phone("phone_num").alias("phone_num"), mask_email("email").alias("email"), "user_level",
        days_to_date("birthday").alias("birthday"), "gender", ms_to_ts("create_time").alias("create_time"),
        ms_to_ts("operate_time").alias("operate_time"), lit_date(day).alias("start_date"),
        F.lit(OPEN_END).cast("date").alias("end_date"), F.lit(OPEN_END).cast("date").alias("ds"))


DIMENSIONS = {
    "dim_sku": dim_sku, "dim_coupon": dim_coupon, "dim_activity": dim_activity, "dim_province": dim_province,
    "dim_promotion_pos": dim_promotion_pos, "dim_promotion_refer": dim_promotion_refer,
    "dim_user_zip": dim_user_zip,
}


# -- entry points taking (spark, base) ----------------------------------------

def dim_sku_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_sku(feed_of(spark, base), day)


def dim_coupon_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_coupon(feed_of(spark, base), day)


def dim_activity_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_activity(feed_of(spark, base), day)


def dim_province_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_province(feed_of(spark, base), day)


def dim_promotion_pos_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_promotion_pos(feed_of(spark, base), day)


def dim_promotion_refer_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_promotion_refer(feed_of(spark, base), day)


def dim_date_from(spark, base, day=None):
    """Without a day, the year of the feed's latest change."""
    if day is not None:
        return dim_date(spark, day)
    latest = read_table(spark, base, "db_changes").agg(biz_day_of_ms(F.max("ts_ms")).alias("run_day"))
    return _calendar(latest.where("run_day is not null"))


def dim_user_zip_from(spark, base, day=DEFAULT_RUN_DAY):
    return dim_user_zip(feed_of(spark, base), day)


# -- reference SQL (DuckDB) for the default run day ----------------------------------------

_D = DEFAULT_RUN_DAY

DIM_PROVINCE_SQL = f"""
with {FEED_SQL}, p as {state_sql('base_province')}, r as {state_sql('base_region')}
select cast(p.a['id'] as bigint) id, p.a['name'] province_name, p.a['area_code'] area_code, p.a['iso_code'] iso_code,
  p.a['iso_3166_2'] iso_3166_2, cast(p.a['region_id'] as bigint) region_id, r.a['region_name'] region_name,
  date '{_D}' ds
from p left join r on p.a['region_id'] = r.a['id']
"""

DIM_PROMOTION_REFER_SQL = f"""
with {FEED_SQL}, p as {state_sql('promotion_refer')}
select cast(a['id'] as bigint) id, a['refer_name'] refer_name, epoch_ms(cast(a['create_time'] as bigint)) create_time,
  epoch_ms(cast(a['operate_time'] as bigint)) operate_time, date '{_D}' ds
from p
"""

DIM_ACTIVITY_SQL = f"""
with {FEED_SQL}, r as {state_sql('activity_rule')}, i as {state_sql('activity_info')},
d as {state_sql('base_dic', key='dic_code')}
select cast(r.a['id'] as bigint) activity_rule_id, cast(i.a['id'] as bigint) activity_id, i.a['activity_name'] activity_name,
  r.a['activity_type'] activity_type_code, d.a['dic_name'] activity_type_name, i.a['activity_desc'] activity_desc,
  epoch_ms(cast(i.a['start_time'] as bigint)) start_time, epoch_ms(cast(i.a['end_time'] as bigint)) end_time,
  epoch_ms(cast(r.a['create_time'] as bigint)) create_time,
  cast(r.a['condition_amount'] as decimal(16,2)) condition_amount, cast(r.a['condition_num'] as bigint) condition_num,
  cast(r.a['benefit_amount'] as decimal(16,2)) benefit_amount, cast(r.a['benefit_discount'] as decimal(16,2)) benefit_discount,
  case r.a['activity_type'] when '3101' then '满' || r.a['condition_amount'] || '元减' || r.a['benefit_amount'] || '元'
    when '3102' then '满' || r.a['condition_num'] || '件打' || r.a['benefit_discount'] || ' 折'
    when '3103' then '打' || r.a['benefit_discount'] || '折' end benefit_rule,
  cast(r.a['benefit_level'] as bigint) benefit_level, date '{_D}' ds
from r left join i on r.a['activity_id'] = i.a['id']
left join d on d.a['parent_code'] = '31' and d.a['dic_code'] = r.a['activity_type']
"""

DIM_USER_ZIP_SQL = f"""
with {FEED_SQL}, u as {state_sql('user_info')}
select cast(a['id'] as bigint) id, a['login_name'] login_name, a['nick_name'] nick_name,
  case when a['name'] is not null then substr(a['name'], 1, 1) || '*' end name,
  case when regexp_matches(a['phone_num'], '^1[3-9][0-9]{{9}}$')
       then substr(a['phone_num'], 1, 3) || '****' || substr(a['phone_num'], 8, 4) end phone_num,
  case when regexp_matches(a['email'], '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9-.]+$')
       then '***@' || split_part(a['email'], '@', 2) end email,
  a['user_level'] user_level, date '1970-01-01' + cast(a['birthday'] as integer) birthday, a['gender'] gender,
  epoch_ms(cast(a['create_time'] as bigint)) create_time, epoch_ms(cast(a['operate_time'] as bigint)) operate_time,
  date '{_D}' start_date, date '9999-12-31' end_date, date '9999-12-31' ds
from u
"""
