"""One identity for the accounts and devices of a person, for profiles that span shop and carrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.masking import SHOP_EMAIL, SHOP_PHONE
from quayside.operators.components import connected_components
from quayside.plans.common import feed_of
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import Feed


def device_accounts(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """``mid`` and ``uid``: the shop account that most sessions of a device belong to, the smallest id if several do."""
    sessions = (records.select("common.mid", "common.uid", "common.sid").where("mid is not null and sid is not null")
                .distinct().groupBy("mid", "uid").agg(F.count("*").alias("sessions")))
    known = sessions.join(accounts.select(F.col("id").alias("uid")), "uid")
    return known.groupBy("mid").agg(F.max_by("uid", F.struct("sessions", -F.col("uid").cast("long"))).alias("uid"))


def one_id(feed: Feed, records: DataFrame) -> DataFrame:
    """Accounts of shop and carrier and devices (``node_type``, ``node_id``) with their common ``identity`` and its ``members``.

    Accounts belong together if they share a valid phone number or email address,
    a device belongs to the account that uses it most. Chains of any length count,
    as does a number that very many accounts share: accounts are linked with the
    number, not with each other.
    """
    shop = feed.table("shop", "user_info").select("id", "phone_num", "email")
    carrier = feed.table("tms", "user_info", live_only=True).select("id", "phone_num", "email")

    def node(kind: str, name: str) -> Column:
        return F.concat(F.lit(kind + ":"), F.col(name))

    accounts = (shop.select(F.lit("shop").alias("node_type"), F.col("id").alias("node_id"), "phone_num", "email")
                .unionByName(carrier.select(F.lit("tms").alias("node_type"), F.col("id").alias("node_id"), "phone_num", "email")))
    accounts = accounts.withColumn("node", F.concat_ws(":", "node_type", "node_id"))
    # "~" sorts after all kinds of nodes, so that a shared value is never the smallest of a group.
    shared = F.array_compact(F.array(F.when(F.col("phone_num").rlike(SHOP_PHONE), node("~phone", "phone_num")),
                                     F.when(F.col("email").rlike(SHOP_EMAIL), F.lower(node("~email", "email")))))
    devices = records.select(F.col("common.mid").alias("node_id")).where("node_id is not null").distinct()
    links = (accounts.select(F.col("node").alias("a"), F.explode(shared).alias("b"))
             .union(device_accounts(records, shop).select(node("device", "mid"), node("shop", "uid"))))
    nodes = accounts.select("node_type", "node_id", "node").unionByName(
        devices.select(F.lit("device").alias("node_type"), "node_id", node("device", "node_id").alias("node")))
    named = nodes.join(connected_components(links), "node", "left").withColumn("identity", F.coalesce("root", "node"))
    sizes = named.groupBy("identity").agg(F.count("*").alias("members"))
    return named.join(sizes, "identity").select("node_type", "node_id", "identity", "members")


def one_id_from(spark, base):
    return one_id(feed_of(spark, base), log_records(spark, base))
