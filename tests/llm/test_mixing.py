"""Rates meet the targets they are fitted to."""

import pytest
from pyspark.sql import functions as F

from quayside.llm.mixing import mix_to_weights


def test_expected_words_meet_targets(spark):
    prose = "The cat sat on a mat and looked at number %d of the birds in that tree"
    rows = [(i, prose % i if i % 4 else "BUY!! NOW!! $$$ " * (i % 9 + 1)) for i in range(200)] + [(None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rate", F.lit("x"))
    labelled = spark.createDataFrame([(i, "prose" if i % 4 else "noise") for i in range(0, 200, 3)] + [(1, None)],
                                     "doc_id long, domain string")
    mixed = mix_to_weights(docs, labelled, {"prose": 0.6, "noise": 0.4})
    assert mixed.count() == 202 and mixed.where("rate < 0 or rate is null").count() == 0
    total, prose_words = mixed.agg(F.sum("n_tokens"), F.sum(F.expr("n_tokens * rate * domains['prose']"))).first()
    assert prose_words == pytest.approx(0.6 * total, rel=0.01)


def test_without_known_domains_every_document_counts_once(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y")], "doc_id long, text string, own string")
    nothing = spark.createDataFrame([], "doc_id long, domain string")
    for weights in ({}, {"prose": 1.0}):
        mixed = mix_to_weights(docs, nothing, weights)
        assert {(r.doc_id, r.text, r.own, r.n_tokens, r.rate) for r in mixed.collect()} == {(1, "a b", "x", 2, 1.0), (None, None, "y", 0, 1.0)}
    assert mix_to_weights(docs.limit(0), nothing, {"prose": 1.0}).count() == 0
    labelled = docs.selectExpr("doc_id", "own as domain")
    assert mix_to_weights(docs.limit(0), labelled, {"x": 1.0}).count() == 0


def test_sources_as_domains(spark):
    """Two sources with texts of different kinds; the large one gets a third of the words."""
    rows = [(i, "THE BIG SALE IS ON" if i % 5 else "a quiet story of two old friends", "shop" if i % 5 else "tales") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_to_weights(docs, docs.selectExpr("doc_id", "source as domain"), {"shop": 1, "tales": 2})
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.expr("n_tokens * rate")).alias("n")).collect()}
    assert words["tales"] / sum(words.values()) == pytest.approx(2 / 3, rel=0.02)
