import pytest
from pyspark.sql import functions as F

from quayside.plans import shop_dashboards as sd
from tests.compare import assert_same

CASES = [
    (sd.sales_clean_from, sd.SALES_CLEAN_SQL),
    (sd.product_sales_daily_from, sd.PRODUCT_SALES_DAILY_SQL),
    (sd.product_ranking_from, sd.PRODUCT_RANKING_SQL),
    (sd.price_strength_overview_from, sd.PRICE_STRENGTH_OVERVIEW_SQL),
    (sd.price_strength_warning_from, sd.PRICE_STRENGTH_WARNING_SQL),
    (sd.traffic_source_top10_from, sd.TRAFFIC_SOURCE_TOP10_SQL),
    (sd.search_word_top10_from, sd.SEARCH_WORD_TOP10_SQL),
    (sd.product_metrics_from, sd.PRODUCT_METRICS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), base, sql)


def test_global_row_number_is_dense_and_ordered(spark):
    from quayside.operators.ranking import global_row_number
    df = spark.range(0, 5000, numPartitions=7).withColumn("v", (F.col("id") * 7919) % 1000)
    out = global_row_number(df, [F.col("v").desc(), F.col("id")], "rn").collect()
    want = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(((r.rn, r.v, r.id) for r in out))
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [(g[1], g[2]) for g in got] == want


def test_product_360_one_row_per_product(spark, sf_dir):
    out = sd.product_360_from(spark, sf_dir)
    n_products = spark.read.parquet(f"{sf_dir}/shop_skus.parquet").select("shop_id", "product_id").distinct().count()
    assert out.count() == n_products == out.select("shop_id", "product_id").distinct().count()
    # sales agree with the clean rows of the period
    total = sd.sales_clean_from(spark, sf_dir).where(F.col("stat_time").between("2026-12-02", "2026-12-31")) \
        .agg(F.sum("cleaned_sales_volume")).first()[0] or 0
    assert out.agg(F.sum("sales_volume")).first()[0] <= total


def test_jobs_report_every_table(spark, sf_dir, tmp_path):
    ranking = {r.table_name: r.row_count for r in sd.shop_ranking_job_from(spark, sf_dir, str(tmp_path / "r")).collect()}
    assert ranking["product_ranking"] == sd.product_ranking_from(spark, sf_dir).count()
    assert len(ranking) == 7
    p360 = {r.table_name: r.row_count for r in sd.product_360_job_from(spark, sf_dir, str(tmp_path / "p")).collect()}
    assert set(p360) == {"product_360", "product_metrics", "reconcile_results"}
    exported = spark.read.option("header", True).csv(str(tmp_path / "p" / "product_360_csv"))
    assert exported.count() == p360["product_360"]
    checks = spark.read.parquet(str(tmp_path / "p" / "reconcile_results"))
    assert checks.where("status <> 'match'").count() == 0
