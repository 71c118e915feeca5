import pytest

from quayside.plans import product_diagnosis as pd_
from tests.compare import assert_same

CASES = [
    (pd_.product_grade_from, pd_.PRODUCT_GRADE_SQL),
    (pd_.product_value_ratios_from, pd_.PRODUCT_VALUE_RATIOS_SQL),
    (pd_.category_benchmark_from, pd_.CATEGORY_BENCHMARK_SQL),
    (pd_.product_value_tag_from, pd_.PRODUCT_VALUE_TAG_SQL),
    (pd_.competitiveness_score_from, pd_.COMPETITIVENESS_SCORE_SQL),
    (pd_.score_amount_view_from, pd_.SCORE_AMOUNT_VIEW_SQL),
    (pd_.price_band_view_from, pd_.PRICE_BAND_VIEW_SQL),
    (pd_.visit_conversion_view_from, pd_.VISIT_CONVERSION_VIEW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), sf_dir, sql)


def test_odd_rows(spark, data_root):
    base = f"{data_root}/odd"
    for fn, sql in CASES:
        assert_same(fn(spark, base), base, sql)


def test_job_counts_match_layers(spark, sf_dir, tmp_path):
    out = pd_.product_diagnosis_job_from(spark, sf_dir, str(tmp_path / "diag"))
    counts = {r.table_name: r.row_count for r in out.collect()}
    for name, fn in pd_.LAYERS.items():
        assert counts[name] == fn(spark.read.parquet(f"{sf_dir}/product_scores.parquet")).count()
    # rerun replaces the tables
    again = pd_.product_diagnosis_job_from(spark, sf_dir, str(tmp_path / "diag"))
    assert {r.table_name: r.row_count for r in again.collect()} == counts
