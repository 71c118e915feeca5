"""The pipeline's stages on odd tables: empty ones, clashing columns, repeated ids and rows."""

import pytest

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.mixing import mix_to_weights
from quayside.llm.ngram_jaccard import one_of_each_group
from quayside.llm.secrets import mask_secrets
from quayside.llm.toxicity import drop_toxic

CLASHING = ["spans", "doc_key", "row_key", "own", "toxicity", "text_key", "masked", "node", "group", "p", "bins"]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
STORY = "once upon a time there was a small boat on a very wide and quiet sea"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), *CLASHING) for i, t in rows], SCHEMA)


def stages(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "nobody has ever seen this item in any text at all")], "item_id long, text string")
    return {"toxicity": lambda d: drop_toxic(d, labels), "copies": one_of_each_group,
            "leaks": lambda d: drop_contaminated(d, items), "secrets": mask_secrets,
            "mixing": lambda d: mix_to_weights(d, labels.selectExpr("doc_id", "'x' as domain"), {"x": 1.0})}


@pytest.mark.parametrize("name", ["toxicity", "copies", "leaks", "secrets", "mixing"])
def test_clean_documents_stay_as_they_are(spark, name):
    rows = [(1, STORY), (2, None), (3, ""), (None, "no id"), (4, "other words here")]
    docs = documents(spark, rows)
    stage = stages(spark)[name]
    assert sorted(map(tuple, stage(docs).select(*docs.columns).collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    assert stage(docs.limit(0)).count() == 0


def test_unique_texts_stay_when_ids_repeat(spark):
    docs = documents(spark, [(1, STORY), (5, STORY), (5, "a text of its own"), (5, "a text of its own"), (7, STORY + " indeed"), (None, STORY)])
    kept = sorted(((r.doc_id, r.text) for r in one_of_each_group(docs).collect()), key=str)
    assert kept == [(1, STORY), (5, "a text of its own"), (None, STORY)]


def test_masks_replace_secrets_only(spark):
    # Made-up credentials.
    docs = documents(spark, [(1, "see password=hunter2hunter2 there"), (1, "see nothing there")])
    got = {r.text: r.n_chars for r in mask_secrets(docs).collect()}
    assert "see nothing there" in got and all(len(t) == n and "hunter2" not in t for t, n in got.items())
