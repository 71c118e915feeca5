"""Rule-based text quality: repetition, length, and distance from what a language looks like.

A text's shares of character kinds and of common words are compared with those
of each language by the Jensen-Shannon distance. A long enough text that is far
from every language is not kept; short texts give no stable shares and
are judged by the other rules alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.word_hashes import _BLANK, run_hashes, shingles, slices, text_bytes, word_runs
from quayside.session import ship_package

COMMON_WORDS = (
    # English, German, French, Spanish
    "the of to and is in that it for on with as was at by be this from or an are",
    "der die das und ist in zu den von mit sich des ein eine nicht auf im für als",
    "le la les de des et en un une du que qui dans est pour pas sur au il elle",
    "el los las del y que en es se no con por su para una lo como al o",
)
MIN_WORDS = 50
"""Shortest text that is compared with the languages."""
CHARACTER_WEIGHT = 2
"""Shares of character kinds vary less between good texts than those of words, so their distance counts more."""
MAX_DISTANCE = 0.62
WINDOW_WORDS = 8

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_KINDS = 8
_KIND = np.full(256, 6, dtype=np.uint8)  # other marks
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[list(b".,;:'\"-()")] = 4
_KIND[_SYMBOL] = 5
_KIND[0x80:] = 1  # letters with accents, and their second bytes
_KIND[0] = 7
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _common_hashes() -> np.ndarray:
    words = sorted({w for line in COMMON_WORDS for w in line.split()})
    data, offsets = text_bytes(pa.array(words))
    return np.sort(run_hashes(data, offsets[:-1], offsets[1:]))


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[offsets])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, characters, symbols and repetitions of each text."""
    data, offsets = text_bytes(texts)
    count = len(texts)
    starts, ends = word_runs(data, offsets)
    at = np.searchsorted(starts, offsets)
    words = run_hashes(data, starts, ends)
    repeated = np.zeros(count, dtype=np.int64)
    double_lines = np.zeros(count, dtype=np.int64)
    for i in range(count):
        own = words[at[i]:at[i + 1]]
        if len(own) > WINDOW_WORDS:
            _, first, seen = np.unique(shingles(own, WINDOW_WORDS), return_inverse=True, return_counts=True)
            again = seen[first] > 1
            if again.any():
                edge = np.zeros(len(own) + 1, dtype=np.int64)
                edge[:len(again)] += again
                edge[WINDOW_WORDS:WINDOW_WORDS + len(again)] -= again
                repeated[i] = int((np.cumsum(edge) > 0).sum())
        if len(own):
            lines = [x for x in data[offsets[i]:offsets[i + 1]].tobytes().split(b"\n") if x.strip(b" \t\n\x0b\x0c\r")]
            double_lines[i] = len(lines) - len(set(lines))
    in_word = ~_BLANK[data] & ((data & 0xC0) != 0x80)
    return {
        "n_words": np.diff(at), "word_chars": _sums(in_word, offsets), "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": double_lines, "n_repeat_words": repeated}


def distance(p: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of shares from the reference shares."""
    m = (p + reference) / 2

    def part(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(reference, p.shape))) / 2, 0, 1))


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Shares of character kinds and common words over all texts of each language.

    Every text has the same weight. Tasks hand over sums, one row a language.
    """
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                m = measure_shares(part.column("text"))
                for lang, row in zip(part.column("lang").to_pylist(), m):
                    if lang is not None and row.any():
                        sums[lang] = sums[lang] + row if lang in sums else row
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([list(v) for v in sums.values()])],
                                             names=["lang", "shares"])

    parts = docs.select("text", "lang").mapInArrow(run, "lang string, shares array<double>")
    rows = (parts.select("lang", F.posexplode("shares")).groupBy("lang", "pos").agg(F.sum("col").alias("share"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "share"))).alias("shares"))
            .orderBy("lang").collect())
    out = {}
    for r in rows:
        shares = np.array([x.share for x in r.shares])
        kinds, common = shares[:_KINDS], shares[_KINDS:]
        out[r.lang] = kinds / max(1e-9, kinds.sum()), common / max(1e-9, common.sum())
    return out


def measure_shares(texts: pa.Array) -> np.ndarray:
    """Each text's two histograms side by side, as shares."""
    data, offsets = text_bytes(texts)
    count, common = len(texts), _common_hashes()
    starts, ends = word_runs(data, offsets)
    lowered = run_hashes(_LOWER[data], starts, ends)
    place = np.minimum(np.searchsorted(common, lowered), len(common) - 1)
    place[common[place] != lowered] = len(common)
    sizes = np.diff(np.searchsorted(starts, offsets))
    kinds = np.bincount(np.repeat(np.arange(count), np.diff(offsets)) * _KINDS + _KIND[data],
                        minlength=count * _KINDS).reshape(count, _KINDS)
    words = np.bincount(np.repeat(np.arange(count), sizes) * (len(common) + 1) + place,
                        minlength=count * (len(common) + 1)).reshape(count, len(common) + 1)
    return np.concatenate([x / np.maximum(1, x.sum(axis=1, keepdims=True)) for x in (kinds, words)], axis=1)


def judge_quality(docs: DataFrame, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Counts and verdict for every whole text; null counts as empty.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than 20 words, or
    over 30 % of them in repeated windows of 8 words), ``kept``, and the distance
    from the nearest language. Without references only the base rules count.
    """
    ship_package(docs.sparkSession)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                m = measure(part.column("text"))
                failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
                shares = np.split(measure_shares(part.column("text")), [_KINDS], axis=1)
                far = np.min([CHARACTER_WEIGHT * distance(shares[0], kinds) + distance(shares[1], common)
                              for kinds, common in references.values()] or [np.zeros(part.num_rows)], axis=0)
                odd = (m["n_words"] >= MIN_WORDS) & (far > MAX_DISTANCE)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), *(pa.array(m[n].astype(np.int64)) for n in longs),
                     pa.array(failed), pa.array(~failed & ~odd), pa.array(far)],
                    names=["doc_id", *longs, "base_failed", "kept", "language_distance"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{n} long" for n in longs)
        + ", base_failed boolean, kept boolean, language_distance double")


def document_rules(spark, base: str) -> DataFrame:
    """Quality rules over every document, against references from the whole corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ship_package(spark)
    return judge_quality(docs, language_references(docs))
