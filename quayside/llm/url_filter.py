"""URL filters: host rules, then a weighted vocabulary.

A rule allows or blocks a host with all its subdomains, below a path. URLs
without a rule are searched for vocabulary by one Aho-Corasick automaton: one
strict term, or several different soft ones, block the URL. Terms count only as
whole words of the URL, so that "essex" holds no "sex".
"""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import ship_package

HOST_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/"))
STRICT_TERMS = ("casino", "porn", "xxx", "viagra", "cialis", "adult", "escort", "spam", "malware", "phishing", "warez")
SOFT_TERMS = ("ads", "track", "tracker", "free", "cheap", "bet", "bets", "pill", "pills", "win", "winner", "bonus",
              "loan", "loans", "dating", "jackpot", "slots", "poker", "farm", "click", "popup", "banner", "promo")
SOFT_LIMIT = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest rule that fits, as ``struct(verdict, rule)``; null if none does."""
    found = [F.when(((host == at) | host.endswith(f".{at}")) & path.startswith(below),
                    F.struct(F.lit(verdict).alias("verdict"), F.lit(at + below).alias("rule")))
             for verdict, at, below in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*found)


def vocabulary(strict=STRICT_TERMS, soft=SOFT_TERMS) -> ahocorasick.Automaton:
    """An automaton whose matches say the term and whether it is strict."""
    terms = ahocorasick.Automaton()
    for term in soft:
        terms.add_word(term, (term, False))
    for term in strict:
        terms.add_word(term, (term, True))
    terms.make_automaton()
    return terms


def blocked_by_terms(url: str, terms: ahocorasick.Automaton, soft_limit: int = SOFT_LIMIT) -> bool:
    """Whether whole words of the URL hold a strict term or ``soft_limit`` different soft ones."""
    url, soft = url.lower(), set()
    for end, (term, strict) in terms.iter(url):
        start = end - len(term) + 1
        if (start and url[start - 1].isalnum()) or url[end + 1:end + 2].isalnum():
            continue
        if strict:
            return True
        soft.add(term)
    return len(soft) >= soft_limit


def filter_urls(pages: DataFrame, rules=HOST_RULES, strict=STRICT_TERMS, soft=SOFT_TERMS) -> DataFrame:
    """Judge every URL: ``page_id``, ``host``, ``path``, ``rule`` (null without one) and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path, so only its
    words count; a null one has none and is allowed.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("boolean")
    def has_terms(urls: pd.Series) -> pd.Series:
        terms = vocabulary(strict, soft)
        return pd.Series([blocked_by_terms(u or "", terms) for u in urls], dtype=bool)

    found = (pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("terms", has_terms("url")))
    return found.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                        F.coalesce("ruled.verdict", F.when(F.col("terms"), "block").otherwise("allow")).alias("verdict"))


def page_urls(spark, base: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(spark.read.parquet(f"{base}/pages.parquet"))
