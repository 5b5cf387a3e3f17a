"""The guarantee on false rejections. All measurements are made up for the test."""

from pyspark.sql import functions as F

from shopseg.llm.quality_rules import CUTOFFS, apply_cutoffs, fit_cutoffs


def test_all_rules_together_keep_the_bound_on_false_rejections(spark):
    """Each rule alone would reject 3% of the good texts, others each time."""
    rules, good = list(CUTOFFS), 4000
    rows = []
    for k in range(good + 700):
        high = rules[k % 7] if k >= good else rules[k % 100 // 3] if k % 100 < 21 else None
        rows.append((k, "en", int(k < good), *(100.0 if rule == high else 0.0 for rule in rules)))
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, quality int, " + ", ".join(f"{c} double" for c in rules))
    judged = apply_cutoffs(measured.drop("quality"), fit_cutoffs(measured.drop("quality"), measured.select("doc_id", "quality")))
    rejected = judged.filter(F.size("rules_failed") > 0)
    lost, caught = rejected.filter(F.col("doc_id") < good).count(), rejected.filter(F.col("doc_id") >= good).count()
    assert lost <= 0.05 * good and caught >= 100


def test_a_cutoff_lies_between_good_and_bad_texts(spark):
    """Good texts have up to 15% symbols, bad ones 25%."""
    shares = {"symbol_share": "if(doc_id < 3000, doc_id % 4 * 0.05, 0.25)"}
    measured = spark.range(3600).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "'en' as stratum", *(f"cast({shares.get(c, 0)} as double) as {c}" for c in CUTOFFS))
    row = fit_cutoffs(measured, measured.selectExpr("doc_id", "int(doc_id < 3000) as quality")).first().asDict()
    assert row.pop("symbol_share") == 0.2 and set(row.values()) == {"en", float("inf")}
