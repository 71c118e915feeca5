"""Compare two results of the same measures key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], cols: list[str],
              tolerance: float = 1e-6) -> DataFrame:
    """Full outer join on ``keys``; per key a status of ``match``, ``mismatch``,
    ``left_only`` or ``right_only``. Numeric values match within ``tolerance``;
    nulls match nulls."""
    lsel = left.select(*keys, *[F.col(c).alias(f"left_{c}") for c in cols]).withColumn("_l", F.lit(True))
    rsel = right.select(*keys, *[F.col(c).alias(f"right_{c}") for c in cols]).withColumn("_r", F.lit(True))
    j = lsel.join(rsel, keys, "full")
    same = F.lit(True)
    for c in cols:
        lc, rc = F.col(f"left_{c}"), F.col(f"right_{c}")
        numeric = dict(j.dtypes)[f"left_{c}"] in ("double", "float", "int", "bigint") or \
            dict(j.dtypes)[f"left_{c}"].startswith("decimal")
        if numeric:
            eq = (lc.isNull() & rc.isNull()) | (F.abs(lc.cast("double") - rc.cast("double")) <= tolerance)
            same = same & F.coalesce(eq, F.lit(False))
        else:
            same = same & lc.eqNullSafe(rc)
    status = (F.when(F.col("_l").isNull(), "right_only").when(F.col("_r").isNull(), "left_only")
              .when(same, "match").otherwise("mismatch"))
    return j.withColumn("status", status).drop("_l", "_r")
