"""Defaults shared by the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quayside.sources.cdc import Feed

# Run day used when a caller gives none: the last day of the loaded span.
DEFAULT_RUN_DAY = "2026-12-31"


def feed_of(spark: SparkSession, base: str) -> Feed:
    return Feed(spark, base)


# -- reference SQL (DuckDB) building blocks, used by the SQL constants beside the queries --

# Changes without an image say nothing about a row, unless they delete it.
FEED_SQL = ("feed as (select * from (select * from db_changes union all select * from ref_rows) "
            "where op = 'd' or after is not null)")


def state_sql(table: str, day: str = DEFAULT_RUN_DAY, db: str = "shop", key: str = "id") -> str:
    """A table's day-D state in DuckDB: per key the latest change up to the end of D, deletes removed."""
    from quayside.functions.time import day_end_ms
    return (f"(select after a from (select op, after, row_number() over (partition by "
            f"coalesce(after['{key}'], before['{key}']) order by ts_ms desc, msg_offset desc) rn from feed "
            f"where source['db'] = '{db}' and source['table'] = '{table}' and ts_ms < {day_end_ms(day)}) "
            f"where rn = 1 and op <> 'd')")


def day_sql(ms_expr: str) -> str:
    """Business day (UTC+8) of an epoch-ms expression in DuckDB."""
    return f"(date '1970-01-01' + cast(floor((cast({ms_expr} as bigint) + 28800000) / 86400000) as integer))"
