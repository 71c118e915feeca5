import pytest
from pyspark.sql import functions as F

from quayside.plans import logistics_jobs as jobs
from quayside.plans import logistics_warehouse as wh
from quayside.plans.common import feed_of

DAY = "2026-12-20"


def _same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_load_equals_first_load(spark, sf_dir, tmp_path):
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    jobs.logistics_first_load(spark, sf_dir, inc, "2026-12-19")
    daily = {r.table_name: r.row_count for r in jobs.logistics_daily_load(spark, sf_dir, inc, DAY).collect()}
    first = {r.table_name: r.row_count for r in jobs.logistics_first_load(spark, sf_dir, full, DAY).collect()}
    assert daily == first
    for name in ("scd2_tms_user", "scd2_user_address", "parcel_ordered", "parcel_milestones", "parcel_process",
                 "transport_finished", "hub_scans"):
        _same(jobs.read_current(spark, inc, name), jobs.read_current(spark, full, name))


def test_history_ranges_never_overlap(spark, sf_dir):
    h = wh.scd2_tms_user(feed_of(spark, sf_dir), DAY)
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.start_date") < F.col("b.start_date"))
                      & (F.col("a.end_date") >= F.col("b.start_date")))
    assert overlaps.count() == 0
    assert h.where(F.col("start_date") > F.col("end_date")).count() == 0


def test_milestones_one_row_per_cargo_and_milestone(spark, sf_dir):
    m = wh.parcel_milestones(feed_of(spark, sf_dir), DAY)
    assert m.count() == m.select("id", "milestone").distinct().count()
