"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each rotated by its place, so that order
counts. A text is the sum of the vectors of its runs, and so is a language. A
text has the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.labelled import MAX_CHARS, in_fold
from quayside.session import ship_package

DIMENSIONS = 1024
TRAINING_ROWS = 4_000
"""Labelled texts that the prototypes of all languages together are built from."""
KNOWN_RUNS = 30_000
_OTHER = re.compile(r"[\W\d_]+")


def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


class Profiles:
    """Vectors of letter runs, made when first seen and kept up to a bound."""

    def __init__(self):
        self._letters: dict[str, np.ndarray] = {}
        self._rows: dict[str, int] = {}
        self._table = np.zeros((0, DIMENSIONS), dtype=np.int8)

    def _run(self, letters: str) -> np.ndarray:
        out = np.ones(DIMENSIONS, dtype=np.int8)
        for place, c in enumerate(letters):
            if c not in self._letters:
                self._letters[c] = _letter(ord(c))
            out = out * np.roll(self._letters[c], place)
        return out

    def profile(self, text: str) -> np.ndarray | None:
        """The text's vector at unit length; None if it has no letter."""
        words = _OTHER.sub(" ", text.lower()).strip()
        if not words:
            return None
        line = f" {words} "
        runs = Counter(map("".join, zip(line, line[1:], line[2:])))
        total = np.zeros(DIMENSIONS, dtype=np.float32)
        names = list(runs)
        for k in range(0, len(names), KNOWN_RUNS // 2):
            part = names[k:k + KNOWN_RUNS // 2]
            if len(self._rows) + len(part) > KNOWN_RUNS:
                self._rows.clear()
            if len(self._table) == 0:
                self._table = np.zeros((KNOWN_RUNS, DIMENSIONS), dtype=np.int8)
            for r in part:
                if r not in self._rows:
                    self._table[len(self._rows)] = self._run(r)
                    self._rows[r] = len(self._rows)
            rows = self._table[[self._rows[r] for r in part]]
            total += np.array([runs[r] for r in part], dtype=np.float32) @ rows.astype(np.float32)
        length = np.linalg.norm(total)
        return total / length if length else total


def prototypes(sample: list[tuple[str, str]]) -> dict[str, np.ndarray]:
    """One unit vector for each language."""
    profiles, sums = Profiles(), {}
    for text, lang in sample:
        vector = profiles.profile(text)
        if vector is not None:
            sums.setdefault(lang, []).append(vector)
    means = {lang: np.mean(v, axis=0) for lang, v in sorted(sums.items())}
    return {lang: m / max(1e-9, float(np.linalg.norm(m))) for lang, m in means.items()}


def identify_language(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Predict the language of every whole text from those of up to ``rows`` labelled ones.

    Keeps the columns of ``docs`` and adds ``lang_pred`` and ``lang_score``
    (cosine, 0 at least), replacing columns of these names. A text that is null
    or has no letter is ``und`` with score 0, and so is all text if no language
    was learnt. Ties go to the language that sorts first.
    """
    ship_package(docs.sparkSession)
    # The same number of texts from each language, so that rare ones are learnt as well.
    langs = labelled.where("lang is not null").select("lang").distinct().count()
    usable = (labelled.where(F.col("lang").isNotNull() & (F.length("text") <= MAX_CHARS))
              .select("lang", "text", F.xxhash64("lang", "text").alias("h")))
    chosen = (usable.select("lang", "h")
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
              .where(F.col("place") <= max(1, rows // max(1, langs))).select("h").distinct())
    sample = usable.join(F.broadcast(chosen), "h").dropDuplicates(["h"]).orderBy("h").select("text", "lang").collect()
    known = docs.sparkSession.sparkContext.broadcast(prototypes([(r.text, r.lang) for r in sample]))

    def run(batches):
        profiles = Profiles()
        names = list(known.value)
        table = np.array([known.value[n] for n in names]) if names else np.zeros((0, DIMENSIONS))
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                vector = profiles.profile(text) if names and any(map(str.isalpha, text)) else None
                if vector is None:
                    langs.append("und")
                    scores.append(0.0)
                else:
                    near = table @ vector
                    langs.append(names[int(near.argmax())])
                    scores.append(float(np.clip(near.max(), 0, 1)))
            kept = [n for n in batch.schema.names if n not in ("lang_pred", "lang_score")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*kept, "lang_pred", "lang_score"])

    plain = docs.drop("lang_pred", "lang_score")
    return plain.mapInArrow(run, plain.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)


def document_languages(spark, base: str) -> DataFrame:
    """Language of every document, and whether its own was kept from the training."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = identify_language(docs.select("doc_id", "text"), docs.where(~in_fold(4, 2)))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
