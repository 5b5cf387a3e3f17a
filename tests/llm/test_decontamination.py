"""Benchmark items whose windows occur at several places. All texts are made up for the tests."""

from shopseg.llm.decontamination import contaminated

MEDIAN = "find the median of 3 7 9 12 15 18 21 24"
SHOP = "Every day the shop sells 5 pears and 5 plums to the school"


def held(spark, texts, item):
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r["doc_id"]: r["consistent"] for r in contaminated(frame, bench).collect()}


def test_repeated_templates_are_read_along_the_item(spark):
    texts = [(0, MEDIAN), (1, f"1 2 3 4 5 6 7 8 9 and then {MEDIAN} 8 8 8 8 8 8"), (2, MEDIAN.replace("median", "mean"))]
    assert held(spark, texts, MEDIAN) == {0: 1.0, 1: 1.0}


def test_a_similar_question_before_the_item_does_not_hide_it(spark):
    other = SHOP.replace("5 pears", "8 pears")
    texts = [(0, f"{other}. {SHOP}."), (1, other), (2, other), (2, SHOP)]
    assert held(spark, texts, SHOP) == {0: 1.0, 2: 1.0}
