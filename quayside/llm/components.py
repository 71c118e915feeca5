"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` (long). Returns ``node``, ``root``.
    Alternates two rewrites until nothing changes: every node first hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. Each
    ends with fewer detours, so even long chains take few rounds. Neighbours are
    only ever reduced to a minimum, never gathered, so hubs are no problem.
    """
    current = stored(_directed(edges), "component-edges")
    state = _fingerprint(current)
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _directed(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            smaller.select("a", F.col("m").alias("b")))
        current = stored(_directed(smaller), "component-edges")
        before, state = state, _fingerprint(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node; loops go."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())
