"""Values that jobs must give on small made-up feeds."""

import datetime as dt

from quayside.plans import realtime_cdc, retail_jobs
from quayside.sources.cdc import Feed

CHANGE = ("msg_offset long, op string, before map<string,string>, after map<string,string>, source map<string,string>, ts_ms long, "
          "db string, table_name string")


def feed_from(spark, changes):
    """Made-up changes: (table, op, before, after, time)."""
    rows = [(n, op, before, after, {"db": "shop", "table": table}, ts, "shop", table) for n, (table, op, before, after, ts) in enumerate(changes)]
    return Feed(spark, "", spark.createDataFrame(rows, CHANGE))


def rule(sink, columns="id,name"):
    return {"source_table": "brands", "sink_table": sink, "sink_columns": columns, "sink_row_key": "id"}


def synced(spark, changes):
    return {(r.sink_table, r.columns["name"]) for r in realtime_cdc.dimension_sync(feed_from(spark, changes)).collect()}


def test_dropping_or_changing_a_rule_empties_its_table(spark):
    base = [("table_process_dim", "r", None, rule("dim_a"), 10), ("brands", "c", None, {"id": "1", "name": "old"}, 20)]
    assert synced(spark, base) == {("dim_a", "old")}
    assert synced(spark, base + [("table_process_dim", "d", rule("dim_a"), None, 30)]) == set()
    changed = base + [("table_process_dim", "u", {"sink_columns": "id"}, rule("dim_a"), 30),
                      ("brands", "c", None, {"id": "2", "name": "new"}, 40), ("brands", "c", None, {"id": "3", "name": "late"}, 25)]
    assert synced(spark, changed) == {("dim_a", "new")}
    renamed = base + [("table_process_dim", "u", {"sink_table": "dim_a"}, rule("dim_b"), 30), ("brands", "c", None, {"id": "2", "name": "new"}, 40)]
    assert synced(spark, renamed) == {("dim_b", "new")}


def test_landing_leaves_out_changes_without_image_or_key(spark):
    feed = feed_from(spark, [("user_info", "c", None, {"id": "1"}, 5), ("user_info", "u", None, None, 6), ("user_info", "c", None, {"name": "x"}, 7)])
    assert [(r.row_key, r.image) for r in retail_jobs.cdc_daily_landing(feed, "2026-12-31").collect()] == [("1", {"id": "1"})]
