"""Ranked search against scoring every document in turn."""

import math
import random
import re
from collections import Counter

import pytest

from quayside.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        found = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            found += [(-score, doc_id is None, doc_id)] if score > 0 else []
        found.sort(key=lambda f: (f[0], f[1], f[2] or 0))
        out += [(item, n + 1, f[2], -f[0]) for n, f in enumerate(found[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("piece_terms, query_terms, k", [(2_000_000, 1_000_000, 10), (40, 60, 3)])
def test_equals_brute_force(spark, piece_terms, query_terms, k):
    rng = random.Random(7)
    vocabulary = ["the", "The", "Ünï", "ünï", "x1", "4", *(f"w{i}" for i in range(60))]
    shares = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(vocabulary, shares, k=rng.choice([1, 3, 9, 9, 40, 200])))
             for _ in range(150)] + [None, "", "--- ...", "the the the", "w5"]
    docs = [(i * 13 % 997, t) for i, t in enumerate(texts)] + [(None, "w5"), (3, "w5 w6"), (3, "w5 w6")]
    items = [(i, t) for i, t in enumerate(texts[::9])] + [(2, "w7 w8"), (90, "unknown"), (91, None), (92, "w5")]
    index = build_index(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n long").repartition(4), piece_terms)
    found = search(index, spark.createDataFrame(items, "item_id long, text string"), k, query_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(build_index(docs.limit(0)), items).count() == 0
    index = build_index(docs)
    assert search(index, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(index, items).collect()] == [("q", 1, 1)]
