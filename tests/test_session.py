"""Where intermediate files may go."""

from types import SimpleNamespace

import pytest

from quayside.session import checkpoint_root
from quayside.sources.cdc import Feed


def test_cluster_needs_a_shared_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_changes_without_an_image_leave_the_row_alone(spark):
    """Made-up changes: the second one lost its after image."""
    rows = [(1, "c", None, {"id": "1", "name": "a"}, 10), (2, "u", {"name": "a"}, None, 20), (3, "u", None, None, 30)]
    feed = spark.createDataFrame(rows, "msg_offset long, op string, before map<string,string>, "
                                       "after map<string,string>, ts_ms long")
    from pyspark.sql import functions as F
    feed = feed.withColumns({"db": F.lit("shop"), "table_name": F.lit("user_info"),
                             "source": F.create_map(F.lit("db"), F.lit("shop"), F.lit("table"), F.lit("user_info"))})
    assert [r.id for r in Feed(spark, "", feed).table("shop", "user_info").collect()] == ["1"]
