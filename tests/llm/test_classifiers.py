"""Toxicity, language, quality: accuracy on held-out documents, and defined results for odd rows."""

import pytest
from pyspark.sql import functions as F

from quayside.llm.language_id import document_languages, identify_language
from quayside.llm.quality_classifier import document_quality, score_quality
from quayside.llm.quality_rules import judge_quality
from quayside.llm.toxicity import document_toxicity, score_toxicity, train

ODD = [(1, None), (2, ""), (3, "123 ½ ² !!"), (None, "the cat and the dog"), (4, "word " * 5000), (4, "word " * 5000)]


def odd_docs(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    return docs.withColumns({c: F.lit("x") for c in ("toxicity", "quality", "lang_pred", "lang_score")})


@pytest.mark.parametrize("query, label", [(document_toxicity, "toxic"), (document_quality, "quality")])
def test_held_out_accuracy(spark, data_root, query, label):
    base = f"{data_root}/sf0.1"
    found = query(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out")
    right, count = found.agg(F.sum((F.col("predicted") == F.col(label)).cast("int")), F.count(label)).first()
    assert right / count > 0.93


def test_short_insults_count():
    # Made up for the test: plain sentences, and the same with insults of four to six letters.
    plain = [f"the {a} {b} and you near the {c} was seen by many people" for a in ("old", "new", "red", "big")
             for b in ("house", "tower", "bridge", "garden") for c in ("river", "market", "school", "harbour")]
    insults = ["scum", "trash", "idiot", "clown", "moron"]
    rude = [t.replace("many", insults[i % 5]).replace("people", insults[(i + 1 + i % 3) % 5]) for i, t in enumerate(plain)]
    model = train([(t, 0) for t in plain] + [(t, 1) for t in rude])
    assert model.score("what a scum and idiot and clown lives in the old house") >= 0.5
    assert model.score("what a tower and bridge and school in the old market") < 0.5


def test_toxic_documents_are_found(spark, data_root):
    base = f"{data_root}/sf0.1"
    found = document_toxicity(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where(
        "held_out and toxic = 1")
    assert found.where("predicted = 1").count() / found.count() > 0.85


def test_held_out_languages(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = document_languages(spark, base).join(
        spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() / found.count() > 0.97


def test_odd_rows_and_no_labels(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.toxicity for r in score_toxicity(docs, labels).collect()} == {0.0}
    assert {r.quality for r in score_quality(docs, labels).collect()} == {0.5}
    teacher = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("x", None)],
                                    "text string, lang string")
    got = [(r.doc_id, r.lang_pred) for r in identify_language(docs, teacher).collect()]
    assert got[:4] == [(1, "und"), (2, "und"), (3, "und"), (None, "en")] and len(got) == 6


def test_repetition_counts(spark):
    eight = "a b c d e f g h"
    texts = [None, "one\none\n\n \none two", f"{eight} x {eight}", "é# " * 3]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {}).collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.kept) for r in rows]
    assert got == [(0, 0, 0, 0, 0, False), (4, 12, 0, 1, 0, False), (17, 17, 0, 0, 16, False), (3, 6, 3, 0, 0, False)]
