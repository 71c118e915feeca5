"""Containment search against brute force on made-up texts."""

import random

from quayside.llm.decontamination import drop_contaminated, find_contaminated


def shingle_set(text, width=5):
    w = (text or "").lower().split()
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_equals_brute_force(spark):
    rng = random.Random(3)
    items = [" ".join(f"w{rng.randrange(300)}" for _ in range(n)) for n in (3, 5, 6, 9, 12, 15, 16, 31, 33, 60)]
    docs = [None, "", items[0], items[0] + " more"]
    for _ in range(120):
        filler = [f"f{rng.randrange(999)}" for _ in range(rng.choice([0, 5, 200]))]
        words = rng.choice(items).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        at = rng.randrange(len(filler) + 1)
        docs.append(" ".join(filler[:at] + words + filler[at:]).upper())
    items += [None, "", " "]
    left = spark.createDataFrame([(i, t, "en") for i, t in enumerate(docs)] + [(None, items[5], "en")] * 2,
                                 "doc_id long, text string, item_id string").repartition(3)
    right = spark.createDataFrame(list(enumerate(items)) + [(5, items[5])], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_shared) for r in find_contaminated(left, right).collect()}
    want = set()
    for i, d in [*enumerate(docs), (None, items[5])]:
        for j, t in enumerate(items):
            a, b = shingle_set(d), shingle_set(t)
            if b and 100 * len(a & b) >= 80 * len(b):
                want.add((i, j, len(a & b)))
    assert got == want and len(want) > 40
    clean = {r.doc_id for r in drop_contaminated(left, right).collect()}
    assert clean == set(range(len(docs))) - {i for i, *_ in want}
    assert find_contaminated(left, right.limit(0)).count() == 0
