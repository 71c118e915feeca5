"""Brands renamed within the period, as the largest tables have them, stay one row of a report."""

import os

import pytest

from quayside.plans import retail_reports as reports
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of


@pytest.mark.parametrize("report, key", [
    (reports.repeat_purchase_by_brand, ["tm_id"]),
    (reports.order_stats_by_brand, ["recent_days", "tm_id"]),
    (reports.order_stats_by_category, ["recent_days", "category1_id", "category2_id", "category3_id"]),
])
def test_one_row_for_each_key(spark, data_root, report, key):
    rows = report(feed_of(spark, os.path.join(data_root, "sf0.1")), DEFAULT_RUN_DAY).collect()
    assert rows and len({tuple(r[k] for k in key) for r in rows}) == len(rows)
