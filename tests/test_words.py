"""Dictionary words in texts: searching, splitting and moderation. All texts are made up for the tests."""
from quayside.operators.ranking import exact_percentiles
from quayside.plans.realtime_cdc import moderate


def test_many_short_words_are_not_sent_through_the_driver(spark):
    words = spark.range(60_000).selectExpr("hex(id) as word", "'P1' as level")
    graded = moderate(spark.createDataFrame([(1, "see EA5F"), (2, "xyz")], "id long, msg string"), words)
    assert {r.id: r.violation_msg for r in graded.collect()} == {1: "E, EA, EA5, EA5F, A, A5, A5F, 5, 5F, F", 2: ""}
    plan = graded._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [word" in plan


def test_moderation_with_a_long_word_table(spark):
    words = spark.range(12_000).selectExpr("concat('w', id, 'z') as word", "if(id % 2 = 0, 'P0', 'P1') as level")
    comments = spark.createDataFrame([(1, "hello,w10z"), (2, "w7z and w3z, w7z"), (3, "fine"), (4, None), (5, "w10z,ok")],
                                     "id long, msg string")
    got = {r.id: (r.is_violation, r.violation_grade, r.violation_msg) for r in moderate(comments, words).collect()}
    assert got == {1: (1, "P0", "w10z"), 2: (0, "P1", "w7z, w3z"), 3: (0, "", ""), 4: (0, "", ""), 5: (0, "", "")}


def test_moderation_sends_no_comments_to_the_executors(spark):
    words = spark.range(3_000).selectExpr("concat('w', id, 'z') as word", "'P1' as level")
    comments = spark.range(40).selectExpr("id", "concat('see w', id, 'z') as msg")
    graded = moderate(comments, words)
    assert {r.id: r.violation_msg for r in graded.collect()} == {i: f"w{i}z" for i in range(40)}
    plan = graded._jdf.queryExecution().executedPlan().toString()
    assert "BuildLeft" not in plan


def test_exact_percentiles(spark):
    values = spark.createDataFrame([(4.0,), (1.0,), (None,), (3.0,), (3.0,)], "v double")
    assert exact_percentiles(values, "v", [0.0, 0.5, 0.75, 1.0]) == [1.0, 3.0, 3.25, 4.0]
    assert exact_percentiles(values.limit(0), "v", [0.5]) == [None]
