"""A warehouse whose layers read each other's partitions has the same rows as direct computation."""

import pytest

from quayside.plans import retail_backfill as backfill
from quayside.plans import retail_facts as facts
from quayside.plans import retail_jobs as jobs
from quayside.plans.common import feed_of
from quayside.sources.app_logs import log_records

DAY, BEFORE = "2026-12-31", "2026-12-30"


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("warehouse"))
    counts = [backfill.retail_backfill(spark, small_dir, out, d, d).collect() for d in (BEFORE, DAY)]
    return out, {(r.table_name, str(r.ds)): r.row_count for part in counts for r in part}


def test_partitions_equal_the_direct_results(spark, small_dir, warehouse):
    out, counts = warehouse
    feed, records = feed_of(spark, small_dir), log_records(spark, small_dir)
    feed.pin(DAY)
    direct = jobs.daily_summary_tables(feed, records, DAY) | jobs.daily_report_tables(feed, records, DAY)
    for name, df in direct.items():
        rows = df.collect()
        assert counts[name, DAY] == len(rows), name
        if rows:
            written = spark.read.parquet(f"{out}/{name}").where(f"ds = date'{DAY}'").select(*df.columns)
            assert sorted(map(str, written.collect())) == sorted(map(str, rows)), name
    feed.unpin()


def test_changes_set_apart_by_table_give_the_same_facts(spark, sf_dir, tmp_path):
    feed = feed_of(spark, sf_dir)
    apart = feed.by_table("shop", str(tmp_path / "changes"))
    one = apart.all.where("table_name = 'cart_info'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_name" in one
    apart.pin(DAY)
    for fact in (facts.fact_order_detail, facts.fact_cart_add, facts.fact_coupon_used, facts.fact_favor_add):
        want = sorted(map(str, fact(feed, DAY).collect()))
        assert want and sorted(map(str, fact(apart, DAY).collect())) == want, fact.__name__
        assert "InMemoryTableScan" in fact(apart, DAY)._jdf.queryExecution().toString(), fact.__name__
    apart.unpin()
