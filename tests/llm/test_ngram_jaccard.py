"""The similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from quayside.llm.ngram_jaccard import shared_needed, similarity_components, small_set_limit

BLANKS = " \t\n\x0b\x0c\r"


def words_of(text):
    for c in BLANKS:
        text = text.replace(c, " ")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]


def brute_force(rows, width=5, percent=80):
    sets = []
    for _, text in rows:
        w = words_of(text or "")
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    ids = [min((r[0] for r, g in zip(rows, group) if g == mine and r[0] is not None), default=None) for mine in group]
    return sorted(((r[0], len(s), i if s else r[0]) for r, s, i in zip(rows, sets, ids)), key=str)


def made_texts(seed):
    """Random texts of all sizes with copies in which a few words changed (made up for the test)."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "Été été", "a b c d e", "A b c d e f"]
    common = [f"line{i}" for i in range(12)]
    for size in [5, 6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 18, 20, 30, 60, 120]:
        for _ in range(3):
            base = [f"w{rng.randrange(400)}" for _ in range(size)] + (common if rng.random() < 0.4 else [])
            texts.append(" ".join(base))
            for _ in range(rng.randrange(7)):
                copy = list(base)
                for _ in range(rng.randrange(4)):
                    at = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                    copy[at:at + 1] = rng.choice([[], ["new"], [copy[at], f"x{rng.randrange(99)}"]])
                texts.append(rng.choice([" ", "\n"]).join(copy))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(made_texts(seed))] + [(None, "one two"), (7, "no other text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(5)
    found = similarity_components(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)


def test_large_group_of_copies_keeps_every_link(spark):
    """A long text with one to three words changed: some copies are linked only through others."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(250):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([1, 1, 2, 2, 3, 4])):
            copy[at] = f"y{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, similarity_components(docs).collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert similarity_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boundary_between_small_and_large_sets():
    assert shared_needed(10, 10, 80) == 9
    assert small_set_limit(80, 0) < small_set_limit(80) < 20
