"""Masking and hashing of personal fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.time import to_col

# Mobile number of the retail shop: 11 digits starting 13-19.
SHOP_PHONE = r"^1[3-9][0-9]{9}$"
SHOP_EMAIL = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"
# Mobile number prefixes accepted by the carrier, and its email pattern.
CARRIER_PHONE = r"^(13[0-9]|14[01456879]|15[0-35-9]|16[2567]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}$"
CARRIER_EMAIL = r"^[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+$"


def first_char_star(c) -> Column:
    """First character followed by ``*`` (null stays null)."""
    c = to_col(c)
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("*")))


def mask_phone(c, pattern: str = SHOP_PHONE) -> Column:
    """``138****5678`` for a valid number, else null."""
    c = to_col(c)
    return F.when(c.rlike(pattern), F.concat(F.substring(c, 1, 3), F.lit("****"), F.substring(c, 8, 4)))


def mask_email(c, pattern: str = SHOP_EMAIL) -> Column:
    """``***@domain`` for a valid address, else null."""
    c = to_col(c)
    return F.when(c.rlike(pattern), F.concat(F.lit("***@"), F.substring_index(c, "@", -1)))


def md5_text(c) -> Column:
    """Lower-case hex md5 of the text (null stays null)."""
    return F.md5(to_col(c))


def md5_if_matches(c, pattern: str) -> Column:
    c = to_col(c)
    return F.when(c.rlike(pattern), F.md5(c))
