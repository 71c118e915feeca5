"""Column encryption for tables and streams.

Chosen columns are encrypted with AES-128-GCM using Spark's built-in
``aes_encrypt``: each value gets a fresh random 12-byte IV, and the stored
bytes are IV, ciphertext and the 16-byte authentication tag (28 bytes more
than the UTF-8 value). Decryption uses ``try_aes_decrypt``, so a value whose
bytes were altered fails authentication and yields null instead of an error;
such rows are flagged and sent to quarantine. The key is supplied by the
caller and is never stored with the data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import as_long
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of

DEFAULT_COLUMNS = ("phone_num", "email", "name")


def _key(key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return F.lit(bytearray(key))


def encrypt_columns(df: DataFrame, cols, key: bytes, as_hex: bool = False) -> DataFrame:
    k = _key(key)
    out = df
    for c in cols:
        enc = F.when(F.col(c).isNotNull(), F.aes_encrypt(F.col(c).cast("binary"), k, F.lit("GCM")))
        out = out.withColumn(c, F.hex(enc) if as_hex else enc)
    return out


def decrypt_columns(df: DataFrame, cols, key: bytes, from_hex: bool = False) -> DataFrame:
    """Decrypted text per column and ``ok``: false when any present value fails authentication."""
    k = _key(key)
    ok = F.lit(True)
    out = df
    for c in cols:
        stored = F.unhex(F.col(c)) if from_hex else F.col(c)
        plain = F.try_aes_decrypt(stored, k, F.lit("GCM"))
        ok = ok & (F.col(c).isNull() | plain.isNotNull())
        out = out.withColumn(f"_{c}_plain", plain.cast("string"))
    out = out.withColumn("ok", ok)
    for c in cols:
        out = out.withColumn(c, F.col(f"_{c}_plain")).drop(f"_{c}_plain")
    return out


def protect_columns(spark: SparkSession, base: str, out_dir: str, key: bytes, day=DEFAULT_RUN_DAY,
                    cols=DEFAULT_COLUMNS) -> DataFrame:
    """Encrypt the user table's personal columns, write it, decrypt it back;
    rows failing authentication also go to ``quarantine``."""
    users = feed_of(spark, base).shop("user_info", day).select(as_long("id").alias("id"), *cols)
    encrypt_columns(users, cols, key).write.mode("overwrite").parquet(f"{out_dir}/encrypted")
    stored = spark.read.parquet(f"{out_dir}/encrypted")
    back = decrypt_columns(stored, cols, key)
    back.where(~F.col("ok")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return back.select("id", *cols, "ok")


def protect_columns_from(spark, base):
    """Round trip with a key drawn for this run (a real deployment passes its own secret)."""
    from quayside.session import scratch_dir
    return protect_columns(spark, base, scratch_dir(spark, "protected"), os.urandom(16))
