"""Exact similarity join of texts on the Jaccard similarity of their word n-grams.

A size-aware join. The similarity of two sets fixes how many elements they must
share, given their sizes:

* **Small sets** list all subsets of exactly that size. Two of them that have a
  subset in common are similar, so no pair is ever compared.
* **Large sets** are found by inverted lists. Only the rarest elements of a set
  are listed: if two sets are similar, they share one of those. A first round
  with estimated counts lists some more, and finds the sets that meet others as
  often as similar sets must; a second one lists those by exact counts. The members of
  a list are compared with its most central member only; pairs that are still
  in different components afterwards, and whose places in the list leave room
  for enough shared elements, are compared one by one. A group of thousands of
  near copies thus costs thousands of comparisons, not millions, and no link
  that joins two components is lost.

``small_set_limit`` puts the boundary where listing subsets stops being cheaper.
Equal sets count as one node from the start. Elements are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.storage import sent_if_small, stored
from quayside.llm.word_hashes import mix, shingles, slices, words_of
from quayside.session import ship_package

SLOT_BITS = 20
BLOCKS = 16
MARGIN = 5
"""Percent of a set's elements listed beyond those that similar sets must meet in at all."""
COMPARISON_COST = 90
"""Rows written and shuffled that cost as much as comparing two sets by their elements."""


def shared_needed(n: int, m: int, percent: int) -> int:
    """Fewest shared elements with which sets of ``n`` and ``m`` elements are similar."""
    return -(-percent * (n + m) // (100 + percent))


def _partners(n: int, percent: int) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def small_set_limit(percent: int, comparison_cost: int = COMPARISON_COST) -> int:
    """Largest size up to which all subsets cost no more rows than lists and a comparison."""
    n = 1
    while sum(comb(n + 1, k) for m in _partners(n + 1, percent)
              if (k := shared_needed(n + 1, m, percent)) <= min(n + 1, m)) <= comparison_cost:
        n += 1
    return n


def _node(elements: np.ndarray) -> int:
    """One number for a whole set, whatever the order of its elements."""
    if not len(elements):
        return 0
    total = np.array([elements.sum(dtype=np.uint64) + np.uint64(len(elements))])
    return int(mix(total).view(np.int64)[0])


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-grams of every text of a batch."""
    words, at = words_of(batch.column("text"), lower=True)
    for i in range(batch.num_rows):
        yield np.unique(shingles(words[at[i]:at[i + 1]], width))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Words are runs of characters other than ASCII blanks, A-Z lower-cased. A text
    of fewer words is one shingle; a text without words, or null, has an empty
    set and is linked with nothing. Two documents link when
    ``100 * shared >= percent * all``.

    Returns one row per row of ``docs`` (repeated rows and null ids included):
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links lead to (null if there is none in the group). Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    limit = small_set_limit(percent)

    scanned = stored(texts.mapInArrow(_scan(width), "doc_id long, node long, n int, block int, counts binary"),
                     "shingle-sets")
    members = scanned.where("block is null").select("doc_id", "node", "n")
    rarity = _rarity(scanned.where("block is not null").select("block", "counts"))

    listed = texts.mapInArrow(_postings(width, percent, limit, spark.sparkContext.broadcast(rarity)),
                              "key long, node long, n int, other int")
    in_list = Window.partitionBy("key")
    met = stored(
        listed.withColumns({"hub": F.min("node").over(in_list), "last": F.max("node").over(in_list),
                            "least_n": F.min("n").over(in_list), "most_n": F.max("n").over(in_list)})
        .where("hub <> last").select("node", "n", "other", *[F.when(F.col("other") > 0, F.col(c)).alias(c)
                                                             for c in ("hub", "least_n", "most_n")]), "met-in-lists")

    # A subset stands for two sizes of sets; those that have it are similar as soon as both sizes are there.
    links = (met.where("other > 0 and (n = other or least_n < most_n) and node <> hub")
             .select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())

    # Similar sets meet in one list more than the margin of the smaller of them.
    close = (met.where("other = 0").groupBy("node", "n").count()
             .where(f"count > floor(ceil({percent} * n / 100) * {MARGIN} / 100)").select("node"))
    sets = _elements(texts, members, close, width)
    lists = _rarest_first(sets, percent)
    room = f"{100 + percent} * least(n - place, hub.n - hub.place) >= {percent} * (n + hub.n)"
    central = stored(lists.where("node <> hub.node").where(room)
                     .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), "central-pairs")
    links = stored(_similar(central, sets, percent).unionAll(links), "links")
    roots = stored(connected_components(links), "roots")
    rest = _open_pairs(lists, roots, percent).join(central, ["a", "b"], "left_anti")
    more = stored(_similar(rest, sets, percent), "links")
    if not more.isEmpty():
        roots = stored(connected_components(links.unionAll(more)), "roots")

    rooted = (members.join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (rooted.join(smallest, "root", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id.

    Rows are told apart by id and text, so a unique text stays even if its id has
    other texts too. Texts without words and rows without an id stay. Repeated rows
    of one id and text leave one. Columns stay as they are, whatever their names.
    """
    own = docs.select(F.struct(*docs.columns).alias("own"), F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    groups = stored(similarity_components(own.select(F.col("row_key").alias("doc_id"), "text"), width, percent)
                    .where("n_shingles > 0").groupBy(F.col("doc_id").alias("row_key"))
                    .agg(F.min("component_id").alias("group"), F.count("*").alias("times")), "document-groups")
    named = groups.join(own.where("doc_id is not null").select("row_key", "doc_id").distinct(), "row_key")
    named = stored(named, "named-groups")
    first = named.groupBy("group").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    # What a group loses is known by row; a row that is repeated word for word loses all but one.
    others = stored(named.join(first, "group").where("row_key <> first.row_key").select("row_key"), "similar-documents")
    kept = own.join(sent_if_small(others), "row_key", "left_anti")
    repeated = stored(named.where("times > 1").select("row_key"), "repeated-rows")
    if not repeated.isEmpty():
        again = sent_if_small(repeated)
        kept = kept.join(again, "row_key", "left_anti").unionByName(
            kept.join(again, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select("own.*")


def _scan(width: int):
    """Node and size of every set; then how often each slot was seen."""
    def run(batches):
        seen = np.zeros(1 << SLOT_BITS, dtype=np.uint32)
        known: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                nodes, sizes = [], []
                for elements in _sets(part, width):
                    node = _node(elements)
                    nodes.append(node)
                    sizes.append(len(elements))
                    if node not in known:
                        known.add(node)
                        np.add.at(seen, _slots(elements), np.uint32(1))
                k = len(nodes)
                yield _batch(doc_id=part.column("doc_id").cast(pa.int64()), node=pa.array(nodes, pa.int64()),
                             n=pa.array(sizes, pa.int32()), block=pa.nulls(k, pa.int32()),
                             counts=pa.nulls(k, pa.binary()))
        if known:
            pack = zstandard.ZstdCompressor(level=1)
            yield _batch(doc_id=pa.nulls(BLOCKS, pa.int64()), node=pa.nulls(BLOCKS, pa.int64()),
                         n=pa.nulls(BLOCKS, pa.int32()), block=pa.array(range(BLOCKS), pa.int32()),
                         counts=pa.array([pack.compress(x.tobytes()) for x in np.split(seen, BLOCKS)], pa.binary()))
    return run


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _rarity(counts: DataFrame) -> np.ndarray:
    """A rank from 0 (rare) to 63 for each slot, from the counts of all tasks.

    It only orders elements, so that lists of common passages stay out of use;
    results don't depend on it. Its size is fixed: one byte a slot.
    """
    def add(batches):
        total: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                seen = np.frombuffer(unpack.decompress(packed), dtype=np.uint32).astype(np.int64)
                total[block] = total[block] + seen if block in total else seen
        for block, seen in total.items():
            rank = np.minimum(63, 2 * np.log2(np.maximum(seen, 1))).astype(np.uint8)
            yield _batch(block=pa.array([block], pa.int32()), ranks=pa.array([rank.tobytes()], pa.binary()))

    ranks = np.zeros((BLOCKS, (1 << SLOT_BITS) // BLOCKS), dtype=np.uint8)
    for row in counts.repartition(BLOCKS, "block").mapInArrow(add, "block int, ranks binary").collect():
        ranks[row.block] = np.frombuffer(row.ranks, dtype=np.uint8)
    return ranks.reshape(-1)


def _postings(width: int, percent: int, limit: int, rarity):
    """List entries of each distinct set: subsets of small ones, the rarest elements of large ones.

    ``other`` is the size of the partners a subset stands for, 0 for a plain list.
    A small set whose partners may be large is in both.
    """
    def run(batches):
        rank = rarity.value.astype(np.uint64) << np.uint64(58)
        known: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                keys, nodes, sizes, others = [], [], [], []
                for elements in _sets(part, width):
                    n, node = len(elements), _node(elements)
                    if n == 0 or node in known:
                        continue
                    known.add(node)
                    found = [(subsets, m) for m, subsets in _subset_keys(elements, percent, limit)]
                    if 100 * n >= percent * (limit + 1):
                        listed = np.sort(rank[_slots(elements)] | elements >> np.uint64(6))
                        found.append((listed[:n - -(-percent * n // 100) + 1 + MARGIN * n // 100], 0))
                    for key, other in found:
                        k = len(key)
                        keys.append(key.view(np.int64))
                        nodes.append(np.full(k, node, dtype=np.int64))
                        sizes.append(np.full(k, n, dtype=np.int32))
                        others.append(np.full(k, other, dtype=np.int32))
                if keys:
                    yield _batch(**{name: pa.array(np.concatenate(values)) for name, values in (
                        ("key", keys), ("node", nodes), ("n", sizes), ("other", others))})
    return run


def _subset_keys(elements: np.ndarray, percent: int, limit: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each possible partner size up to ``limit``: hashes of the subsets whose sharing makes a link."""
    n = len(elements)
    if n > limit:
        return
    for m in _partners(n, percent):
        k = shared_needed(n, m, percent)
        if m <= limit and k <= min(n, m) and not n == m == k:
            chosen = np.array(list(combinations(range(n), k)))
            sums = elements[chosen].sum(axis=1, dtype=np.uint64)
            low, high = sorted((n, m))
            yield m, mix(sums + np.uint64(low * 1_000_003 + high))


def _elements(texts: DataFrame, members: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """All elements of the wanted nodes' sets, each set read from one of the texts that have it."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = list(_sets(part, width))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
                yield _batch(node=pa.array([_node(s) for s in found], pa.int64()),
                             elements=pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))

    # Null counts as an id here, and an id may stand for several texts: the node decides in the end.
    wanted = stored(wanted, "wanted-sets")
    null_id = F.lit(-(1 << 63)).cast("long")
    ids = (members.join(sent_if_small(wanted), "node", "left_semi").groupBy("node")
           .agg(F.coalesce(F.min("doc_id"), null_id).alias("id")).select("id").distinct())
    found = (texts.join(sent_if_small(stored(ids, "wanted-ids")), F.coalesce("doc_id", null_id) == F.col("id"),
                        "left_semi")
             .select("text").mapInArrow(run, "node long, elements array<long>"))
    return stored(found.join(sent_if_small(wanted), "node", "left_semi"), "compared-sets")


def _rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists of the sets' rarest elements by exact counts, with each list's most central member.

    What a copy changed is rare and comes first, so an element's ``place`` in
    its set says how much the set has of its own: little in a central member.
    """
    in_list = Window.partitionBy("key")
    in_set = Window.partitionBy("node")
    lists = (sets.select("node", F.size("elements").alias("n"), F.explode("elements").alias("key"))
             .withColumn("sets", F.count("*").over(in_list)).where("sets > 1")
             .withColumn("place", (F.col("n") - F.count("*").over(in_set)
                                   + F.row_number().over(in_set.orderBy("sets", "key")) - 1).cast("int"))
             .where(f"100 * place <= {100 - percent} * n").drop("sets"))
    return stored(lists.withColumns({
        "hub": F.first(F.struct("node", "n", "place")).over(in_list.orderBy("place", "node")),
        "least_n": F.min("n").over(in_list)}), "lists")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar, by comparing all their elements."""
    first = sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(second, "b").join(first, "a")
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b").distinct())


def _open_pairs(lists: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list in different components that may still be similar.

    One side is always outside the component of the list's central member, and
    is dropped early if even the smallest member leaves no room for a match.
    """
    rooted = (lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .join(roots.select(F.col("node").alias("hub_node"), F.col("root").alias("hub_root")),
                    F.col("hub.node") == F.col("hub_node"), "left")
              .withColumn("hub_root", F.coalesce("hub_root", "hub.node"))
              .select("key", "node", "n", "place", "root", "hub_root", "least_n"))
    outside = (rooted.where("root <> hub_root")
               .where(f"{100 + percent} * (n - place) >= {percent} * (n + least_n)")
               .select("key", *[F.col(c).alias(f"{c}_") for c in ("node", "n", "place", "root")]))
    room = f"{100 + percent} * least(n - place, n_ - place_) >= {percent} * (n + n_)"
    return (outside.join(rooted, "key").where("root <> root_").where(room)
            .select(F.greatest("node", "node_").alias("a"), F.least("node", "node_").alias("b")).distinct())


def document_groups(spark, base: str) -> DataFrame:
    """Groups of near copies among all documents of the corpus under ``base``."""
    return similarity_components(spark.read.parquet(f"{base}/documents.parquet"))
