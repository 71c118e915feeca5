"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases of a few characters, these into phrases of a few
phrases, and so on until one is left. Where a cut falls depends only on the few
symbols around it: deterministic coin tossing turns neighbouring names, which
always differ, into labels below six that still differ, and a phrase begins at
every local minimum. A phrase is named by a hash of what it holds. So a passage
gets the same names wherever it stands, but for a few at its ends, and a change
touches only the phrases that contain it.

The fingerprint keeps, for each of 128 hash functions, one byte of the least hash
of all names. The share of equal bytes estimates how many names two texts share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.word_hashes import mix, slices
from quayside.session import ship_package

SLOTS = 128
FIRST_LEVEL = 2
"""Phrases of the first level, about 3 characters long, are too common to tell texts apart. They count only in the shortest texts."""

_rng = np.random.default_rng(20240307)
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOT = _rng.integers(1, 1 << 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PART = 1 << 19
"""Bytes of text parsed at once, unless one text has more: the arrays then stay in the processor's cache."""


def _groups(x: np.ndarray, begins: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One name for each group of symbols that begins where ``begins`` is true, and where each text's names start."""
    starts = np.flatnonzero(begins)
    place = np.arange(len(x)) - np.repeat(starts, np.diff(np.append(starts, len(x))))
    return mix(np.add.reduceat(x * _PLACE[place % len(_PLACE)], starts)), np.searchsorted(starts, texts)


def _merge_repeats(x: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal symbols becomes one that also tells the run's length, so that neighbours differ."""
    begins = np.ones(len(x), dtype=bool)
    begins[1:] = x[1:] != x[:-1]
    begins[texts] = True
    starts = np.flatnonzero(begins)
    length = np.diff(np.append(starts, len(x))).astype(np.uint64)
    return mix(x[starts] + length * _PLACE[0]), np.searchsorted(starts, texts)


def coin_tossing(x: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Labels from 0 to 5 for symbols whose neighbours differ; neighbouring labels differ too.

    Each round replaces a label by the lowest bit in which it differs from its
    left neighbour: the bit's number and value. 64 bits need four rounds.
    """
    for _ in range(4):
        left = np.empty_like(x)
        left[1:] = x[:-1]
        left[texts] = ~x[texts]
        left ^= x
        number = np.bitwise_count(~left & (left - x.dtype.type(1)))
        x = (x >> number.astype(x.dtype) & x.dtype.type(1)).astype(np.uint8) + 2 * number
    return x


def parse(x: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level's phrases: their names, and where those of each text start. No text is empty."""
    x, texts = _merge_repeats(x, texts)
    label = coin_tossing(x, texts)
    left, right = np.roll(label, 1), np.roll(label, -1)
    right[np.append(texts[1:], len(x)) - 1] = 6
    begins = (label < left) & (label < right)
    begins[texts] = True
    return _groups(x, begins, texts)


def phrase_names(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that count, with the number of their text. No text may be empty."""
    x = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    at = np.cumsum([0, *map(len, texts[:-1])])
    own, level, names, owners = np.arange(len(texts)), 0, [], []
    while len(own):
        x, at = parse(x, at)
        level += 1
        sizes = np.diff(np.append(at, len(x)))
        done = sizes == 1
        counts = np.repeat(done | (level >= FIRST_LEVEL), sizes)
        names.append(x[counts])
        owners.append(np.repeat(own, sizes)[counts])
        x, own, sizes = x[np.repeat(~done, sizes)], own[~done], sizes[~done]
        at = np.cumsum(sizes) - sizes
    return np.concatenate(names), np.concatenate(owners)


def _times_before(names: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """How often the same name stands before each, in sorted names. So repeated passages count by their length."""
    at = np.arange(len(names))
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (owners[1:] != owners[:-1])
    return (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)


def fingerprint_all(texts: list[str | None]) -> list[str]:
    """Fingerprints in hexadecimal; that of a null or empty text is empty."""
    filled = [i for i, t in enumerate(texts) if t]
    out = [""] * len(texts)
    if filled:
        names, owners = phrase_names([texts[i] for i in filled])
        order = np.lexsort((names, owners))
        names, owners = names[order], owners[order]
        starts = np.searchsorted(owners, np.arange(len(filled)))
        names = mix(names + _times_before(names, owners) * _PLACE[1])
        least = np.empty((len(filled), SLOTS), np.uint8)
        hashes = np.empty_like(names)
        for slot, factor in enumerate(_SLOT):
            np.multiply(names, factor, out=hashes)
            # The least hashes have hardly any high bits, so their byte is taken after mixing.
            least[:, slot] = mix(np.minimum.reduceat(hashes, starts)).astype(np.uint8)
        for i, row in zip(filled, least):
            out[i] = row.tobytes().hex()
    return out


def fingerprint_texts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints; ``columns`` maps each text column to the fingerprint's name.

    Other columns stay, in front. Whole texts are parsed, and equal texts have
    equal fingerprints wherever they stand. Null and empty texts have an empty one.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in columns]

    def run(batches):
        for batch in batches:
            for part in slices(batch, next(iter(columns)), PART):
                found = [pa.array(fingerprint_all(part.column(c).to_pylist()), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], names=[*kept, *columns.values()])

    schema = df.select(*kept, *[F.lit("").cast("string").alias(name) for name in columns.values()]).schema
    return df.select(*kept, *columns).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two texts have in common, 0 to 1, from their fingerprints.

    Two empty fingerprints are alike; null counts as empty. Bytes that are equal by chance are taken off.
    """
    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        out = (x == y).to_numpy(dtype=float)
        both = np.flatnonzero((x != "") & (y != "") & (x != y))
        if len(both):
            bytes_of = [np.frombuffer(bytes.fromhex("".join(s.iloc[both])), np.uint8).reshape(-1, SLOTS) for s in (x, y)]
            out[both] = np.maximum(0, ((bytes_of[0] == bytes_of[1]).mean(axis=1) - 1 / 256) / (1 - 1 / 256))
        return pd.Series(out)

    return share(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))
