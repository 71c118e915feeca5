"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import scratch_dir

BROADCAST_ROWS = 500_000
"""Most rows of a narrow table (a few numbers a row, about 10 MB) that are sent to every executor."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    that ran on it, and nothing upstream is computed twice.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count proves that it is small; else unchanged, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
