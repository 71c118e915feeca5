"""Toxicity by compression distance.

zstandard trains two dictionaries on labelled texts: one of ordinary language, and
one that puts before it what toxic texts add. A text is cut into windows of sixteen
words, and each is compressed with both. What the toxic dictionary saves shows how
much of the window toxic texts have said before. How many such windows, and how
clear ones, make a text toxic is calibrated on labelled texts that the dictionaries
have not seen.

Before compression each letter is written as a byte that depends on its word up to
there. So only equal beginnings of words match, not syllables that any two words of
a language may share.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.labelled import in_fold, training_sample
from quayside.session import ship_package

TRAINING_ROWS = 8_000
WINDOW_WORDS = 16
ORDINARY_BYTES, TOXIC_BYTES = 112_640, 2_600
"""Sizes of the trained dictionaries. Toxic texts are mostly ordinary language too, so what they add is short."""
SEVERAL = 5
"""Toxic texts that must share a word before the dictionary can learn from it; rarer ones are mostly chance."""
FOLDS = 3
_FORMS = 200_000
"""Words whose compressible form a process remembers."""
_MARKS = b".,!?;:*#$%&|<>\"'()"
_BLANKED = bytes.maketrans(_MARKS, b" " * len(_MARKS))
_SETTINGS = {"compression_level": 9, "strategy": zstandard.STRATEGY_BTLAZY2, "min_match": 4, "window_log": 19, "hash_log": 17,
             "chain_log": 18, "search_log": 3, "target_length": 64, "write_content_size": False, "write_dict_id": False}
"""A strategy that finds the longest match, so that a window's length doesn't depend on chance."""


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_BLANKED).split()


class _Forms(dict):
    """Words with each letter as a byte that depends on all letters up to it."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _FORMS:
            self.clear()
        state, form = 0, bytearray()
        for letter in word:
            state = zlib.crc32(bytes((letter,)), state)
            form.append(state >> 8 & 0xFF)
        self[word] = bytes(form)
        return self[word]


_form = _Forms().__getitem__


def _joined(words) -> bytes:
    return b" " + b" ".join(map(_form, words)) + b" "


def _trained(samples: list[bytes], size: int, **settings) -> bytes:
    """What zstandard's trainer takes from the samples; all of them if they are too few for it."""
    try:
        return zstandard.train_dictionary(size, samples, level=3, d=8, **settings).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def dictionaries(sample: list[tuple[list[bytes], int]]) -> tuple[bytes, bytes]:
    """Contents of the dictionaries for ordinary and for toxic text, from the words of labelled texts."""
    ordinary = [words for words, toxic in sample if not toxic]
    known = set().union(*ordinary)
    # Each word once a text, or a single text that repeats itself would fill the dictionary.
    added = [set(words) - known for words, toxic in sample if toxic]
    texts = Counter(word for words in added for word in words)
    added = [sorted(word for word in words if texts[word] >= SEVERAL) for words in added]
    common = _trained([_joined(words) for words in ordinary], ORDINARY_BYTES, k=64)
    return common, _trained([_joined(words) for words in added if words], TOXIC_BYTES, k=40) + common


class CompressionClassifier:
    """Scores texts by the bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes, curve: np.ndarray | None = None):
        self.contents, self.curve = (ordinary, toxic), curve
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        self._ordinary, self._toxic = (
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for content in self.contents)

    def __reduce__(self):
        return CompressionClassifier, (*self.contents, self.curve)

    def features(self, words: list[bytes]) -> np.ndarray:
        """How many windows save at least 1, 2, ... 12 bytes, as counts and as shares, and the most that any saves."""
        # A rest of less than half a window joins the one before.
        starts = range(0, max(1, len(words) - WINDOW_WORDS // 2), WINDOW_WORDS)
        windows = [_joined(words[i:i + WINDOW_WORDS if i != starts[-1] else None]) for i in starts]
        saved = np.array([len(self._ordinary(w)) - len(self._toxic(w)) for w in windows])
        counts = np.log1p((np.clip(saved, 0, 12)[:, None] >= np.arange(1, 13)).sum(axis=0))
        return np.concatenate([counts, counts - np.log1p(len(saved)), [saved.max()]])

    def score(self, text: str | None) -> float:
        if self.curve is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] + self.features(_words(text)) @ self.curve[1:], -30, 30))))


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The logistic curve from features to a probability, fitted by Newton steps with a small penalty."""
    middle, scale = x.mean(0), x.std(0) + 1e-6
    z = np.c_[np.ones(len(x)), (x - middle) / scale]
    b, penalty = np.zeros(z.shape[1]), 3e-3 * len(x)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ b, -30, 30)))
        slope = (z * (p * (1 - p))[:, None]).T @ z + penalty * np.eye(len(b))
        b += np.linalg.solve(slope, z.T @ (y - p) - penalty * b)
    return np.concatenate([[b[0] - (b[1:] * middle / scale).sum()], b[1:] / scale])


def train(sample: list[tuple[str, int]]) -> CompressionClassifier:
    """A classifier from labelled texts. Without several texts of both kinds it finds nothing toxic.

    Texts are calibrated with dictionaries trained on the other folds, as those
    that hold a text itself would compress it better than any new one.
    """
    # Equal words are one object: most of a sample's memory would be their copies.
    same: dict[bytes, bytes] = {}
    kinds = [[([same.setdefault(w, w) for w in _words(text)], toxic) for text, toxic in sample if toxic == wanted]
             for wanted in (0, 1)]
    if min(map(len, kinds)) < FOLDS:
        return CompressionClassifier(b"", b"")
    seen, toxic = [], []
    for fold in range(FOLDS):
        held = [s for kind in kinds for s in kind[fold::FOLDS]]
        model = CompressionClassifier(*dictionaries([s for kind in kinds for i, s in enumerate(kind) if i % FOLDS != fold]))
        seen += [model.features(words) for words, _ in held]
        toxic += [label for _, label in held]
    return CompressionClassifier(*dictionaries(kinds[0] + kinds[1]), _curve(np.array(seen), np.array(toxic, dtype=float)))


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text; learn from up to ``rows`` labelled documents outside the held-out fold.

    Keeps the columns of ``docs`` and adds ``toxicity`` (0 to 1), replacing a
    column of that name. Null and empty texts get the score of a text without
    suspicious windows. An empty table of labels gives 0 throughout. Repeated
    rows are scored alike.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(train(training_sample(docs, labels, "toxic", rows)))

    def run(batches):
        for batch in batches:
            scores = pa.array([model.value.score(t.as_py()) for t in batch.column("text")], pa.float64())
            kept = [n for n in batch.schema.names if n != "toxicity"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), scores], names=[*kept, "toxicity"])

    plain = docs.drop("toxicity")
    return plain.mapInArrow(run, plain.withColumn("toxicity", F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; all columns stay as they are.

    Null and empty texts stay, and so do repeated rows of kept texts. A column
    named ``toxicity`` is not read.
    """
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("own"), "doc_id", "text"), labels)
    return scored.where(F.col("toxicity") < limit).select("own.*")


def document_toxicity(spark, base: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the training."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
