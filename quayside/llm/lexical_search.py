"""Ranked word search in an index of documents grouped by length.

How much an occurrence counts depends on the document's length only through a
whole number, the normaliser. All documents with the same one form a stratum. In
it, a term's postings are grouped by how often the term occurs, so that their
impact is computed once for each such count, and the first group gives the most
that the term can add. The sum of these bounds tells how good a stratum's best
document can be: a search visits the most promising strata first, and leaves those
out that can no longer reach its results. Nothing is approximated.

Strata are cut into pieces of bounded size, the unit that one task builds and
searches. Terms are kept as 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import sent_if_small, stored
from quayside.llm.word_hashes import run_hashes, slices, text_bytes, word_runs
from quayside.session import ship_package

PIECE_TERMS = 2_000_000
"""About how many terms, repeats included, the documents of one piece hold."""
QUERY_TERMS = 1_000_000
"""About how many terms the queries have that one pass over the index answers; more queries take more passes."""

_NO_ID = np.iinfo(np.int64).max
"""Stands for a null id, so that it comes last among equal scores."""
_FORM = np.full(256, 0x20, np.uint8)
"""Bytes as terms have them: ASCII digits, letters in lower case, and everything beyond ASCII. Others separate terms."""
_FORM[48:58], _FORM[97:123], _FORM[65:91] = np.arange(48, 58), np.arange(97, 123), np.arange(97, 123)
_FORM[128:] = np.arange(128, 256)

_PIECE = ("m long, piece long, docs array<long>, terms array<long>, runs_at array<int>, times array<int>, "
          "postings_at array<int>, postings array<int>")


@dataclass
class LexicalIndex:
    """``pieces`` of the strata, the number of ``documents`` with a term, and of their ``terms`` with repeats."""
    pieces: DataFrame
    documents: int
    terms: int


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and where each text's terms begin (one more for the end)."""
    data, offsets = text_bytes(texts)
    data = _FORM[data]
    starts, ends = word_runs(data, offsets)
    return run_hashes(data, starts, ends).view(np.int64), np.searchsorted(starts, offsets)


def build_index(docs: DataFrame, piece_terms: int = PIECE_TERMS) -> LexicalIndex:
    """Index the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Rows without a term are left out, as no search can find them. Repeated rows
    are documents of their own. Other columns don't matter.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def lengths(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                _, at = terms_of(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(np.diff(at), pa.int64())], names=["n"])

    def counted(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                terms, at = terms_of(part.column("text"))
                found = [np.unique(terms[a:b], return_counts=True) for a, b in zip(at, at[1:])]
                ends = np.cumsum([0, *(len(t) for t, _ in found)])
                offsets = pa.array(ends, pa.int32())
                columns = [np.concatenate([f[i] for f in found]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(at), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(columns[0], pa.int64())),
                     pa.ListArray.from_arrays(offsets, pa.array(columns[1].astype(np.int32)))],
                    names=["doc_id", "n", "terms", "times"])

    sizes = stored(docs.mapInArrow(lengths, "n long").where("n > 0").groupBy("n").agg(F.count("*").alias("docs")), "text-lengths")
    total = sizes.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.expr("n * docs")), F.lit(0))).first()
    sizes = sizes.withColumn("m", F.expr(f"10 + (90 * n * {total[0]}L) div {max(total[1], 1)}L"))
    cuts = sizes.groupBy("m").agg(F.ceil(F.sum(F.expr("n * docs")) / piece_terms).alias("pieces"))
    strata = sizes.join(cuts, "m").select("n", "m", "pieces")
    rows = (docs.mapInArrow(counted, "doc_id long, n long, terms array<long>, times array<int>")
            .join(sent_if_small(strata), "n")
            .withColumn("piece", F.expr("pmod(xxhash64(doc_id, terms), pieces)")))
    pieces = rows.select("m", "piece", "doc_id", "terms", "times").groupBy("m", "piece").applyInArrow(_piece, _PIECE)
    return LexicalIndex(stored(pieces, "lexical-index"), *total)


def _flat(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The values of all lists of a column, one after another."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks] or [np.zeros(0, np.int64)])


def _piece(rows: pa.Table) -> pa.Table:
    """Turn documents with their terms into terms with their documents, grouped by number of occurrences."""
    terms, times = _flat(rows.column("terms")), _flat(rows.column("times"))
    sizes = np.concatenate([c.value_lengths().to_numpy() for c in rows.column("terms").chunks])
    docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    order = np.lexsort((docs, -times, terms))
    terms, times, docs = terms[order], times[order], docs[order]
    new_term = np.append(True, terms[1:] != terms[:-1])
    runs = np.flatnonzero(new_term | np.append(True, times[1:] != times[:-1]))
    term_starts = np.flatnonzero(new_term)
    values = {"docs": rows.column("doc_id").fill_null(_NO_ID).to_numpy(), "terms": terms[term_starts],
              "runs_at": np.append(np.searchsorted(runs, term_starts), len(runs)), "times": times[runs],
              "postings_at": np.append(runs, len(terms)), "postings": docs}
    lists = {name: pa.array([v], pa.list_(pa.int64() if name in ("docs", "terms") else pa.int32())) for name, v in values.items()}
    return pa.table({"m": rows.column("m").slice(0, 1), "piece": rows.column("piece").slice(0, 1), **lists})


class _Piece:
    """One piece opened for searching; impacts are computed once for each number of occurrences."""

    def __init__(self, row: pa.RecordBatch, wanted: np.ndarray):
        m, (self.docs, terms, runs_at, times, at, self.postings) = row.column("m")[0].as_py(), (
            row.column(n).flatten().to_numpy() for n in ("docs", "terms", "runs_at", "times", "postings_at", "postings"))
        times = times.astype(np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 8 * m)
        where = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        self.held = terms[where] == wanted
        self.most = np.where(self.held, impacts[runs_at[where]], 0)
        self.first, self.last = at[runs_at[where]], at[runs_at[where + 1]]
        self.impacts = np.repeat(impacts, np.diff(at))

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of every document for the terms with these numbers among those wanted."""
        spans = [(slice(self.first[t], self.last[t]), w) for t, w in zip(terms, weights) if self.held[t]]
        # Sums stay far below 2**53, up to which doubles are exact.
        return np.bincount(np.concatenate([self.postings[s] for s, _ in spans]),
                           np.concatenate([self.impacts[s] * w for s, w in spans]), len(self.docs)).astype(np.int64)


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, equal ones by ascending id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        docs, scores = docs[scores >= least], scores[scores >= least]
    order = np.lexsort((docs, -scores))[:k]
    order = order[scores[order] > 0]
    return docs[order], scores[order]


def _opened(batches, wanted: np.ndarray):
    """Lists of opened pieces that together hold about as much as one whole piece or two."""
    pieces, held = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            pieces.append(_Piece(batch.slice(i, 1), wanted))
            held += len(pieces[-1].postings)
            if held >= PIECE_TERMS:
                yield pieces
                pieces, held = [], 0
    if pieces:
        yield pieces


def search(index: LexicalIndex, queries: DataFrame, k: int = 10, query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``k`` best documents for each query (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term's weight falls with the share of documents that hold it; a document's
    score sums weight times impact over the query's distinct terms. Only scores
    above 0 count, equal ones are ordered by id, a null id last. Rows with the same
    ``item_id`` are one query. A query without a known term finds nothing.
    """
    def split(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                terms, at = terms_of(part.column("text"))
                owner = np.repeat(np.arange(part.num_rows), np.diff(at))
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(owner)), pa.array(terms)], names=["item_id", "term"])

    item = queries.select("item_id").schema[0].dataType.simpleString()
    pairs = stored(queries.select("item_id", "text").mapInArrow(split, f"item_id {item}, term long").distinct(), "query-terms")
    passes = max(1, -(-pairs.count() // query_terms))
    found = None
    for n in range(passes):
        part = _search_once(index, pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), k, item)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def _search_once(index: LexicalIndex, pairs: DataFrame, k: int, item: str) -> DataFrame:
    """Answer the queries of one pass; each task returns its own best documents."""
    table = pairs.orderBy("item_id").toArrow()
    wanted, number = np.unique(table.column("term").to_numpy(), return_inverse=True)
    items = table.column("item_id").combine_chunks()
    new = [i for i in range(len(items)) if i == 0 or items[i].as_py() != items[i - 1].as_py()]
    ids, starts = items.take(pa.array(new, pa.int64())), np.array(new, dtype=np.int64)
    sc = index.pieces.sparkSession.sparkContext
    terms = sc.broadcast(wanted)

    def holders(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                held, runs_at, at = (batch.column(n).slice(i, 1).flatten().to_numpy() for n in ("terms", "runs_at", "postings_at"))
                _, mine, _ = np.intersect1d(held, terms.value, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held[mine]), pa.array((at[runs_at[mine + 1]] - at[runs_at[mine]]).astype(np.int64))], names=["term", "df"])

    counts = (index.pieces.select("terms", "runs_at", "postings_at").mapInArrow(holders, "term long, df long")
              .groupBy("term").agg(F.sum("df").alias("df")).toArrow())
    df = dict(zip(counts.column("term").to_pylist(), counts.column("df").to_pylist()))
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df.get(t, 0) + 1))) for t in wanted.tolist()], np.int64)
    plan = sc.broadcast((wanted, number, weight, starts, ids))

    def visit(batches):
        wanted, number, weight, starts, ids = plan.value
        if not len(starts):
            return
        weights, ends = weight[number], np.append(starts[1:], len(number))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(starts)
        for pieces in _opened(batches, wanted):
            bounds = np.array([np.add.reduceat(p.most[number] * weights, starts) for p in pieces])
            for q, visits in enumerate(np.argsort(-bounds, axis=0).T):
                for p in visits:
                    docs, scores = best[q]
                    if bounds[p, q] < (scores[-1] if len(scores) == k else 1):
                        break
                    mine = slice(starts[q], ends[q])
                    more = _best(pieces[p].docs, pieces[p].scores(number[mine], weights[mine]), k)
                    best[q] = _best(np.append(docs, more[0]), np.append(scores, more[1]), k)
        owner = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))],
                                         names=["item_id", "doc_id", "score"])

    return index.pieces.mapInArrow(visit, f"item_id {item}, doc_id long, score long")


def benchmark_matches(spark, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{base}/documents.parquet"))
    return search(index, spark.read.parquet(f"{base}/benchmark.parquet"))
