"""Time conversions between epoch values, text and the business zone.

The shop and the carrier work in UTC+8. Everything here is plain column
arithmetic so it stays inside whole-stage codegen and does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the business zone (UTC+8) from UTC.
BUSINESS_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
OPEN_END = "9999-12-31"


def to_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(day) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def day_start_ms(day) -> int:
    """Epoch ms of 00:00 UTC+8 on ``day``."""
    d = parse_day(day)
    return (d - _dt.date(1970, 1, 1)).days * DAY_MS - BUSINESS_OFFSET_MS


def day_end_ms(day) -> int:
    """Epoch ms of 00:00 UTC+8 on the day after ``day`` (exclusive end)."""
    return day_start_ms(day) + DAY_MS


def shift_day(day, n: int) -> str:
    return (parse_day(day) + _dt.timedelta(days=n)).isoformat()


def as_long(c) -> Column:
    return to_col(c).try_cast("bigint")


def as_money(c) -> Column:
    return to_col(c).try_cast("decimal(16,2)")


def ms_to_ts(c) -> Column:
    """Epoch milliseconds (number or text) to a timestamp instant."""
    return F.timestamp_millis(to_col(c).try_cast("bigint"))


def days_to_date(c) -> Column:
    """Epoch days (number or text) to a date."""
    return F.date_from_unix_date(to_col(c).try_cast("int"))


def iso_utc_to_ts(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text in UTC to a timestamp instant."""
    return F.try_to_timestamp(F.concat(to_col(c), F.lit("+00:00")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def flexible_utc_to_ts(c) -> Column:
    """Carrier time fields: epoch ms digits, or ISO text in UTC."""
    c = to_col(c)
    return F.when(c.rlike("^[0-9]+$"), ms_to_ts(c)).otherwise(iso_utc_to_ts(c))


def local_text_to_ts(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Business-zone local time text to a timestamp instant (null if unparseable)."""
    return F.try_to_timestamp(F.concat(to_col(c), F.lit("+08:00")), F.lit(fmt + "XXX"))


def biz_day_of_ms(c) -> Column:
    """Business day (UTC+8) of an epoch-ms value."""
    ms = to_col(c).try_cast("bigint")
    return F.date_from_unix_date(F.floor((ms + F.lit(BUSINESS_OFFSET_MS)) / F.lit(DAY_MS)).cast("int"))


def biz_day_of_ts(c) -> Column:
    """Business day (UTC+8) of a timestamp instant."""
    return biz_day_of_ms(F.unix_millis(to_col(c)))


def biz_day_text(c, fmt: str = "yyyyMMdd") -> Column:
    """Business day of an epoch-ms value rendered as text."""
    return F.date_format(biz_day_of_ms(c), fmt)


def lit_date(day) -> Column:
    return F.lit(parse_day(day))
