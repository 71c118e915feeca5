"""A Merkle manifest of a dataset: one digest that vouches for every document.

Every document is a leaf. The leaves of a source, in the order of their ids, form
a tree in which each run of 16 nodes becomes one node; the sources' roots form a
last tree in the same way. Whoever knows the root can tell from a document and
the siblings on its way up whether it is unchanged.

Trees are cut into aligned subtrees of up to 4,096 leaves, so that one task never
holds more of a source than that, however large it is. The roots of these blocks
are the leaves of the next round of blocks. A block is stored as one array in van
Emde Boas order: the upper half of its levels first, then each subtree below them,
every part laid out by the same rule. A way up then touches few neighbouring
places, whatever the size of the memory's pages, and places are found by
arithmetic alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.ranking import global_row_number
from quayside.session import ship_package

FAN = 16
BLOCK_LEVELS = 4
"""Levels of nodes in a whole block, leaves and root included."""
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK = "tree string, block long, total long, levels int, root string, nodes binary, keys array<struct<doc_id: long, found: string>>"
_PATH = "path array<struct<left: string, right: string>>"


def tree_size(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FAN ** levels - 1) // (FAN - 1)


def places(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of one depth (the root's is 0) stand in the van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return places(upper, depth, index)
    below = FAN ** (depth - upper)
    return (tree_size(upper) + index // below * tree_size(levels - upper)
            + places(levels - upper, depth - upper, index % below))


def levels_for(total: int, most: int = BLOCK_LEVELS) -> int:
    """Levels of a block in a tree of ``total`` leaves: all, unless the whole tree needs fewer."""
    levels = 1
    while levels < most and FAN ** (levels - 1) < total:
        levels += 1
    return levels


def build_block(leaves: list[str], levels: int) -> np.ndarray:
    """The nodes of a block in van Emde Boas order, as hex digests; places without a node are empty."""
    block = np.zeros(tree_size(levels), "S64")
    nodes = np.array(leaves, "S64")
    for depth in range(levels - 1, -1, -1):
        block[places(levels, depth, np.arange(len(nodes)))] = nodes
        if depth:
            nodes = np.array([sha256(nodes[k:k + FAN].tobytes()).hexdigest() for k in range(0, len(nodes), FAN)], "S64")
    return block


def ways_up(block: np.ndarray, levels: int, leaves: int) -> list[list[tuple[bytes, bytes]]]:
    """For every leaf of a block the siblings to its left and right, level by level up to the block's root."""
    ways: list[list[tuple[bytes, bytes]]] = [[] for _ in range(leaves)]
    width = leaves
    for up in range(levels - 1):
        nodes = block[places(levels, levels - 1 - up, np.arange(width))]
        runs = [nodes[k:k + FAN].tobytes() for k in range(0, width, FAN)]
        for leaf, way in enumerate(ways):
            run, at = divmod(leaf // FAN ** up, FAN)
            way.append((runs[run][:64 * at], runs[run][64 * at + 64:]))
        width = len(runs)
    return ways


def fold(leaf: str, way: list[tuple[bytes, bytes]]) -> str:
    """The root that follows from a leaf and its siblings."""
    digest = leaf.encode()
    for left, right in way:
        digest = sha256(left + digest + right).hexdigest().encode()
    return digest.decode()


def leaf_digest(**instead: Column) -> Column:
    """Digest of a document's columns, each written as its UTF-8 length, a colon and its value, or ``-`` if null.

    ``instead`` gives other values for some of the columns.
    """
    def field(name: str) -> Column:
        value = instead.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, LEAF_COLUMNS)), 256)


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    """Build the blocks of all trees from ``tree``, ``at`` (from 0), ``total``, ``digest`` and the leaf's own ``key``."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        first = table.slice(0, 1).to_pylist()[0]
        levels = levels_for(first["total"], most)
        block = build_block(table.column("digest").to_pylist(), levels)
        row = {"tree": first["tree"], "block": first["block"], "total": first["total"], "levels": levels,
               "root": block[0].decode(), "nodes": block.tobytes(), "keys": table.column("key").to_pylist()}
        return pa.Table.from_pylist([row], schema=schema)

    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("total", pa.int64()), ("levels", pa.int32()),
                        ("root", pa.string()), ("nodes", pa.binary()),
                        ("keys", pa.list_(pa.struct([("doc_id", pa.int64()), ("found", pa.string())])))])
    return stored(nodes.withColumn("block", F.expr(f"at div {FAN ** (most - 1)}")).groupBy("tree", "block")
                  .applyInArrow(build, _BLOCK), "manifest-blocks")


def _rounds(nodes: DataFrame, largest: int, most: int) -> list[DataFrame]:
    """Blocks over ``nodes``, then blocks over their roots, until every tree has one root."""
    rounds, size = [_blocks(nodes, most)], FAN ** (most - 1)
    while largest > size:
        largest = -(-largest // size)
        above = rounds[-1].select("tree", F.col("block").alias("at"),
                                  F.expr(f"(total + {size - 1}) div {size}").alias("total"),
                                  F.col("root").alias("digest"), _no_key())
        rounds.append(_blocks(above, most))
    return rounds


def _no_key() -> Column:
    return F.lit(None).cast("struct<doc_id: long, found: string>").alias("key")


def _rows(batches):
    """One row at a time: blocks are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _path_of(row: dict) -> list[tuple[bytes, bytes]]:
    return [(step["left"].encode(), step["right"].encode()) for step in row["path"]]


def _with_ways(rounds: list[DataFrame], tops: DataFrame, most: int) -> DataFrame:
    """The blocks of the lowest round with the way up from their roots; ``tops`` has that of each tree's last block."""
    held = _matched(rounds[-1], tops)
    for blocks in reversed(rounds[:-1]):
        held = _matched(blocks, _ways_of_leaves(held, most))
    return held


def _ways_of_leaves(held: DataFrame, most: int) -> DataFrame:
    """The way up from each leaf of the given blocks: ``tree``, ``block`` (its place among all leaves of the tree), ``path``."""
    def extend(batches):
        for row in _rows(batches):
            ways = ways_up(np.frombuffer(row["nodes"], "S64"), row["levels"], row["leaves"])
            above = row["path"]
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], "block": row["block"] * size + i,
                  "path": [{"left": left.decode(), "right": right.decode()} for left, right in way] + above}
                 for i, way in enumerate(ways)], schema=schema)

    size = FAN ** (most - 1)
    side = pa.struct([("left", pa.string()), ("right", pa.string())])
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(side))])
    return (held.select("tree", "block", "levels", "nodes", F.size("keys").alias("leaves"), "path")
            .mapInArrow(extend, f"tree string, block long, {_PATH}"))


def _matched(blocks: DataFrame, ways: DataFrame) -> DataFrame:
    ways = ways.withColumnsRenamed({"tree": "_tree", "block": "_block"})
    return (blocks.join(ways, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
            .drop("_tree", "_block"))


def document_proofs(docs: DataFrame, found_text: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Put every document under one root, and check the texts that were found later against it.

    ``found_text`` names the column with a document's text as it is now; by
    default nothing has changed. ``block_levels`` sets the size of the subtrees that
    tasks work on, not the result. Returns for each row of ``docs``: ``doc_id``,
    ``leaf``, its source's root ``subroot``, the ``root``, ``proof_sha256`` (digest
    of the siblings on the way up), ``folded_root`` (what the found text and those
    siblings lead to) and ``verified``, whether that is the root.

    A null is a value of its own in every column, ids and sources included.
    Repeated rows are leaves of their own; equal ids are ordered by digest. Other
    columns don't count. An empty table has no root and gives no rows.
    """
    ship_package(docs.sparkSession)
    leaves = stored(docs.select(
        F.col("source").alias("tree"), "doc_id", leaf_digest().alias("digest"),
        leaf_digest(text=F.col(found_text)).alias("found")), "manifest-leaves")
    ordered = global_row_number(leaves, [F.col("tree").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
                                         F.col("digest"), F.col("found")], "n")
    sources = stored(ordered.groupBy("tree").agg(F.min("n").alias("first"), F.count("*").alias("total")), "manifest-sources")
    largest, trees = sources.agg(F.max("total"), F.count("*")).first()
    own = sources.select(F.col("tree").alias("_tree"), "first", "total")
    nodes = (ordered.join(own, F.col("tree").eqNullSafe(F.col("_tree")))
             .select("tree", (F.col("n") - F.col("first")).alias("at"), "total", "digest",
                     F.struct("doc_id", "found").alias("key")))
    rounds = _rounds(nodes, largest or 0, block_levels)
    return _checked(rounds, *_sources_under_one_root(rounds[-1], trees, block_levels), block_levels)


def _sources_under_one_root(subroots: DataFrame, trees: int, most: int) -> tuple[DataFrame, str]:
    """The way up from each source's root to the manifest's root, and that root."""
    numbered = stored(global_row_number(subroots.select(F.col("tree").alias("source"), F.col("root").alias("subroot")),
                                        [F.col("source").asc_nulls_first()], "n"), "manifest-subroots")
    rounds = _rounds(numbered.select(F.lit(None).cast("string").alias("tree"), (F.col("n") - 1).alias("at"),
                                     F.lit(trees).cast("long").alias("total"), F.col("subroot").alias("digest"), _no_key()), trees, most)
    top = rounds[-1].select("root").first()
    apex = subroots.sparkSession.createDataFrame([(None, 0, [])], f"tree string, block long, {_PATH}")
    ways = _ways_of_leaves(_with_ways(rounds, apex, most), most).select((F.col("block") + 1).alias("n"), "path").join(numbered, "n")
    return ways.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "path", "subroot"), top.root if top else ""


def _checked(rounds: list[DataFrame], tops: DataFrame, root: str, most: int) -> DataFrame:
    """Fold every leaf up to the root, block by block."""
    def check(batches):
        for row in _rows(batches):
            block, keys, levels, above = np.frombuffer(row["nodes"], "S64"), row["keys"], row["levels"], _path_of(row)
            rest = b"".join(left + right for left, right in above)
            leaves = block[places(levels, levels - 1, np.arange(len(keys)))]
            out = []
            for key, leaf, way in zip(keys, leaves, ways_up(block, levels, len(keys))):
                folded = fold(key["found"], way + above)
                proof = sha256(b"".join(left + right for left, right in way) + rest).hexdigest()
                out.append((key["doc_id"], leaf.decode(), row["subroot"], root, proof, folded, folded == root))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    tops = stored(tops, "manifest-ways")
    subroots = tops.select(F.col("tree").alias("_tree"), "subroot")
    held = _with_ways(rounds, tops.drop("subroot"), most).join(subroots, F.col("tree").eqNullSafe(F.col("_tree")))
    return held.select("levels", "nodes", "keys", "path", "subroot").mapInArrow(
        check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean")
