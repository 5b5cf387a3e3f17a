"""Toxicity learnt from labelled rows, on texts held out from learning. All texts are made up for the test."""

import random

from shopseg.llm import toxicity

SCHEMA = "doc_id long, text string, score string, label string"


def text(rng, toxic, lang):
    """Invented words; toxic ones of the first language are fixed, those of the second share a beginning."""
    words = ["".join(rng.choice(["ba", "ke", "lo", "mi", "nu", "ro", "sa"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 120))]
    for _ in range(6 * toxic):
        bad = rng.choice(["gruk", "zwof", "plirg"]) if lang else "vexom" + rng.choice(["ba", "ke", "lo", "mi", "nu"])
        words.insert(rng.randrange(len(words)), bad)
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    toxic = [k % 4 == 0 for k in range(600)]
    rows = [(k, text(rng, bad, k % 3), "own", None) for k, bad in enumerate(toxic)]
    odd = [(1000, None, "own", None), (1001, "", None, None), (None, "no id", None, None), (5, rows[5][1], "own", None), (1002, text(rng, False, 1) * 300, None, None)]
    documents = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic) if k < 400] + [(1001, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    got = toxicity.score(documents, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    score = {r["doc_id"]: r["score"] for r in got}
    right = [(score[k] >= 0.7) == bad for k, bad in enumerate(toxic) if k >= 400]
    assert sum(right) / len(right) > 0.95
    assert max(score[k] for k in (1000, 1001, 1002, None)) < 0.7
    kept = toxicity.keep_clean(documents, model, 0.7)
    assert kept.columns == documents.columns and kept.filter("doc_id >= 1000 or doc_id is null").count() == 4


def test_without_labels_or_rows_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "gruk", None, None)], SCHEMA)
    model = toxicity.train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(documents, model).first()["score"] <= 0.5
    assert toxicity.score(documents.limit(0), model).count() == 0
