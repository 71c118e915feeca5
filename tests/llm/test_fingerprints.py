"""Fingerprints: the same for equal texts, and in proportion to what texts share."""

import random

import numpy as np
from pyspark.sql import functions as F

from quayside.llm.fingerprints import SLOTS, coin_tossing, fingerprint_all, fingerprint_texts, likeness, phrase_names


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


def test_a_passage_has_the_same_phrases_at_every_offset():
    rng = random.Random(1)
    passage = words(rng, 200)
    alone = set(phrase_names([passage])[0])
    for before in ["", "x", "xy", words(rng, 7), "aaaaaaaa"]:
        inside = set(phrase_names([before + passage + words(rng, 3)])[0])
        assert len(alone & inside) > 0.9 * len(alone)


def test_labels_are_small_and_differ_between_neighbours():
    x = np.random.default_rng(5).integers(0, 1 << 63, 5000, dtype=np.uint64)
    texts = np.array([0, 1, 700, 4999])
    labels = coin_tossing(x, texts)
    assert labels.max() < 6
    assert (labels[1:] != labels[:-1])[~np.isin(np.arange(1, 5000), texts)].all()


def test_fingerprints_do_not_depend_on_other_texts_or_slices(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "aa", "ab", "é😀", "a" * 1000, "ab" * 1000, words(rng, 40), words(rng, 300_000), words(rng, 5)]
    single = [fingerprint_all([t])[0] for t in texts]
    assert fingerprint_all(texts) == single
    assert single[:2] == ["", ""] and all(len(f) == 2 * SLOTS for f in single[2:]) and len(set(single)) == len(texts) - 1
    docs = spark.createDataFrame([(i, t, t, "x") for i, t in enumerate(texts * 2)],
                                 "doc_id long, text string, other string, names string").repartition(3)
    found = fingerprint_texts(docs, {"text": "fingerprint", "other": "second"})
    assert found.columns == ["doc_id", "names", "fingerprint", "second"]
    assert sorted((r.doc_id, r.fingerprint, r.second) for r in found.collect()) == [(i, f, f) for i, f in enumerate(single * 2)]
    assert fingerprint_texts(docs.limit(0), {"text": "fingerprint"}).count() == 0


def test_likeness_estimates_the_shared_part(spark):
    rng = random.Random(3)
    base = words(rng, 400)
    half = base[:len(base) // 2] + words(rng, 200)
    pairs = {"same": (base, base), "half": (base, half), "none": (base, words(rng, 400)), "empty": ("", ""), "one": ("", base)}
    rows = [(name, *fingerprint_all(list(pair))) for name, pair in pairs.items()] + [("null", None, None)]
    found = spark.createDataFrame(rows, "name string, a string, b string").select("name", likeness(F.col("a"), F.col("b")).alias("v"))
    got = {r.name: r.v for r in found.collect()}
    assert got["same"] == got["empty"] == got["null"] == 1 and got["one"] == 0
    assert 0.2 < got["half"] < 0.47 and got["none"] < 0.05
