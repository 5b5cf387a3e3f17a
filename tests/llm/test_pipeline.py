"""Pipeline stages on rows without an id and with repeated ones. All texts are made up for the tests."""

import corpus_pipeline

ITEM = "Every day the shop sells 5 pears and 5 plums to the school"
DOCS = "doc_id long, text string"


def prose(start):
    return " ".join(f"word{start + k}" for k in range(40))


def test_near_copies_without_or_with_equal_ids(spark):
    rows = [(None, prose(0)), (None, prose(100)), (7, prose(100)), (5, prose(200)), (5, prose(200)), (5, prose(300)), (None, None), (8, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)


def test_leaks_without_an_id_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"Then: {ITEM}."), (None, prose(0)), (3, ITEM), (3, prose(50)), (4, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_own_columns_survive(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, prose(50 * k) + "\nshared line", 7 * k, f"d{k}", k, "r", "own", None) for k in range(12)]
    schema = "doc_id long, text string, row_number long, digest string, lines_kept long, row string, id string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        want = [(r[0], r[1].split("\n")[0] if name == "line_dedup" else r[1], *r[2:7]) for r in rows]
        assert sorted(tuple(r)[:7] for r in kept.collect()) == want, name


def test_all_stages_in_a_row(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, prose(50 * (k % 30)) + "\nshared line", "en", "web", 9) for k in range(40)] + [(50, ITEM, "en", "web", 9), (51, "", None, None, 0), (52, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*range(30), 51, 52}
