r"""Secrets in texts, with credentials that only count when their parts meet.

Clear finds are reported always: values assigned to names like ``password``,
cloud access identifiers, and long hexadecimal keys. Weak ones mean little
alone: user or client names, web addresses, opaque strings, short assigned
values. They are joined by interval, and reported only where complementary
parts have at most ``SCOPE`` characters between them: a name or an opaque
string beside its counterpart, an address beside both a name and a secret.

Positions are code points, ends exclusive. Everything runs as Spark expressions:
matches become rows, positions running sums, and the interval join running ends
and starts of the spans around each, so its work grows with the matches, not their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import sent_if_small, stored

SCOPE = 200
MASK = "[SECRET]"

_NAMED = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
KINDS = {
    # clear
    "assign": _NAMED + _VALUE,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    # weak, as are assigned values of under 8 characters, told as "short"
    "client": r"""\b(?:user(?:name)?|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "opaque": r"[A-Za-z0-9+/_-]{20,}={0,2}",
    "endpoint": r"""\b(?:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\s"'<>]{4,}""",
}
_CLEAR = ["assign", "access", "hex"]


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind in order: lengths of the text before it (since the last one) and of itself.

    Splitting at the matches gives one piece more than there are matches; its
    entry is null. An opaque string is of interest if it has digits, capitals and small letters.
    """
    def clear(m: Column) -> Column:
        return F.length(F.regexp_replace(m, "^" + _NAMED, "")) >= 8 if kind == "assign" else F.lit(kind in _CLEAR)

    def wanted(m: Column) -> Column:
        return m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]") if kind == "opaque" else F.lit(True)

    found = F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0))
    return F.zip_with(F.split(text, KINDS[kind], -1), found, lambda gap, m: F.when(m.isNotNull(), F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(m).alias("size"), clear(m).alias("clear"),
        wanted(m).alias("wanted"))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All finds of every whole text, one row for each row of ``docs``.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, an
    array of (start, rank, kind, end, clear, covered) sorted by start and kind,
    where ``covered`` is how far earlier spans reach. Null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64(text).alias("text_key"),
                       F.filter(F.concat(*[_matches(text, k) for k in KINDS]), lambda m: m.isNotNull()).alias("found"))
    # Row numbers are drawn once: later steps read them from the files.
    rows = stored(rows, "secret-matches")
    one_kind = Window.partitionBy("row", "m.kind").orderBy("at")
    parts = (rows.select("row", F.posexplode("found").alias("at", "m"))
             .withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(one_kind))
             .where("m.wanted").select("row", (F.col("end") - F.col("m.size")).alias("start"), "end", F.col("m.clear").alias("clear"),
                     F.when((F.col("m.kind") == "assign") & ~F.col("m.clear"), "short").otherwise(F.col("m.kind"))
                     .alias("kind")))
    rank = F.array_position(F.array(*map(F.lit, [*KINDS, "short"])), F.col("kind"))
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("rank", rank)
    # A long user name looks opaque too, but is no secret beside itself.
    in_name = (F.col("kind") == "opaque") & F.coalesce(
        F.max(F.when(F.col("kind") == "client", F.col("end"))).over(before) > F.col("start"), F.lit(False))
    parts = parts.withColumn("in_name", in_name)
    is_name = F.col("kind").isin("access", "client") | F.col("in_name")
    is_secret = F.col("kind").isin("assign", "short", "hex", "opaque") & ~F.col("in_name")

    def near(wanted: Column) -> Column:
        """Whether such a span ends at most ``SCOPE`` before this one starts, or starts so soon after its end."""
        return (F.coalesce(F.max(F.when(wanted, F.col("end"))).over(before) >= F.col("start") - SCOPE, F.lit(False))
                | F.coalesce(F.min(F.when(wanted, F.col("start"))).over(after) <= F.col("end") + SCOPE, F.lit(False)))

    linked = (parts.withColumns({"name_near": near(is_name), "secret_near": near(is_secret)})
              .where(F.col("clear") | (is_name & F.col("secret_near")) | (is_secret & F.col("name_near"))
                     | (F.col("name_near") & F.col("secret_near"))))
    spans = (linked.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0).cast("long")))
             .groupBy("row").agg(F.sort_array(F.collect_list(
                 F.struct("start", "rank", "kind", "end", "clear", "covered"))).alias("spans")))
    return (rows.select("row", "doc_id", "text_key").join(spans, "row", "left")
            .select("doc_id", "text_key", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
                    .alias("spans")))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by a mask, and ``n_chars``, if there, corrected.

    All rows stay, repeated ones too; null and empty texts have no finds. Other
    columns stay as they are, whatever their names.
    """
    found = (find_secrets(docs.select("doc_id", "text")).where(F.size("spans") > 0).select("doc_id", "text_key", "spans")
             .withColumnRenamed("doc_id", "id_").dropDuplicates(["id_", "text_key"]))
    found = sent_if_small(stored(found, "secret-spans"))
    own = docs.select(F.struct(*docs.columns).alias("own"))
    text = F.col("own.text")
    same = F.col("own.doc_id").eqNullSafe(F.col("id_")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_key"))
    pieces = F.transform("spans", lambda s: F.when(s.start >= s.covered, F.concat(
        text.substr(s.covered.cast("int") + 1, (s.start - s.covered).cast("int")), F.lit(MASK)))
        .otherwise(F.lit("")))
    last = F.array_max(F.transform("spans", lambda s: s.end)).cast("int")
    masked = F.concat(F.array_join(pieces, ""), text.substr(last + 1, F.length(text)))
    joined = own.join(found, same, "left").withColumn("masked", F.when(F.col("spans").isNull(), text).otherwise(masked))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.col("spans").isNull(), F.col("own.n_chars"))
               .otherwise(F.length("masked")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return joined.select(*[changed.get(c, F.col("own")[c]).alias(c) for c in docs.columns])


def document_secrets(spark, base: str) -> DataFrame:
    """Secrets of every document as counts, a digest of the clear ones and a list of all."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.clear & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, _CLEAR),
                        F.sha2(told(F.filter("spans", lambda s: s.clear)), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))
