"""Manifests against a plain version that hashes level by level."""

import random
from hashlib import sha256

import numpy as np
import pytest

from quayside.llm.merkle_manifest import document_proofs, places, tree_size


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """Root, and for each leaf the siblings left and right of it on every level."""
    ways, nodes = [[] for _ in leaves], list(leaves)
    at = list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for way, i in zip(ways, at):
            way.append((runs[i // 16][:i % 16], runs[i // 16][i % 16 + 1:]))
        at = [i // 16 for i in at]
        nodes = [digest(*run) for run in runs]
    return nodes[0], ways


def plain_proofs(rows):
    """``rows``: (doc_id, source, lang, n_chars, text, found text)."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0], leaf_of(row[:5]), leaf_of((*row[:4], row[5]))))
    named = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in named:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        trees.append(plain_tree([leaf for _, leaf, _ in sources[s]]))
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = []
    for s, (subroot, ways), top in zip(named, trees, tops):
        for (doc_id, leaf, found), way in zip(sources[s], ways):
            siblings = digest(*(d for left, right in way + top for d in left + right))
            for left, right in way + top:
                found = digest(*left, found, *right)
            out.append((doc_id, leaf, subroot, root, siblings, found, found == root))
    return sorted(out, key=str)


def made_documents(sizes, seed=3):
    """Made-up documents, a few of them changed later."""
    rng, rows = random.Random(seed), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Grüße ß", f"text {rng.random()}"])
            rows.append((rng.choice([None, *range(5000)]), source, rng.choice([None, "de"]), rng.randrange(9), text,
                         text if rng.random() < 0.8 else "changed"))
    return rows


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, now string, root string"


@pytest.mark.parametrize("levels", [2, 3, 4])
def test_equals_plain_version_for_every_size_of_block(spark, levels):
    rows = made_documents({"a": 600, "b": 1, "é": 16, None: 17, "": 2, "Z": 33})
    rows += rows[:3]
    docs = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS).repartition(5)
    assert sorted(map(tuple, document_proofs(docs, "now", levels).collect()), key=str) == plain_proofs(rows)


def test_many_sources(spark):
    rows = made_documents({f"s{i}": 1 + i % 3 for i in range(40)})
    docs = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    found = document_proofs(docs).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    assert sorted(r.proof_sha256 for r in found) == sorted(r[4] for r in plain_proofs(rows))


def test_single_document_and_empty_table(spark):
    row = (1, "a", None, 3, "abc", "abc")
    docs = spark.createDataFrame([(*row, "x")], COLUMNS)
    assert [tuple(r) for r in document_proofs(docs).collect()] == plain_proofs([row])
    assert document_proofs(docs.limit(0)).count() == 0


def test_van_emde_boas_order():
    """Every node has a place of its own, and each lower subtree stands in one piece."""
    depths = [places(4, d, np.arange(16 ** d)) for d in range(4)]
    assert sorted(np.concatenate(depths)) == list(range(tree_size(4)))
    assert sorted([depths[2][5], *depths[3][80:96]]) == list(range(17 * 6, 17 * 7))
