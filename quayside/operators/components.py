"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every node of ``edges`` (``a``, ``b``).

    Each round lets every node follow its smallest neighbour down to the end of the
    way, merges all nodes that end in the same place, and goes on with the links
    between those places. At least half of the linked nodes go each time, and ways
    are shortened by half with every step, so long chains take few rounds too.
    Neighbours are only reduced to their smallest, never gathered.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    found = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().select("node", F.col("node").alias("root")).checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        ends = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("end")).checkpoint()
        while True:
            further = ends.select(F.col("node").alias("end"), F.col("end").alias("next"))
            longer = ends.join(further, "end").select("node", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved")).checkpoint()
            ends = longer.drop("moved")
            if longer.where("moved").isEmpty():
                break
        places = ends.select(F.col("node").alias("root"), "end")
        found = found.join(places, "root", "left").select("node", F.coalesce("end", "root").alias("root")).checkpoint()
        moved = edges.join(ends.select(F.col("node").alias("a"), F.col("end").alias("to_a")), "a")
        moved = moved.join(ends.select(F.col("node").alias("b"), F.col("end").alias("to_b")), "b")
        edges = (moved.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .distinct().checkpoint())
    return found
