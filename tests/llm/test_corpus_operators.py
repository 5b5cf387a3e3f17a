"""Corpus operators on small rows, odd ones among them. All texts are made up for the tests."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shopseg.llm import decontamination, line_dedup, secret_scan, shingle_join, token_counts
from shopseg.llm.packing import Schedule

DOCS = "doc_id long, text string, lang string, source string, n long"


def prose(rng, n):
    return [rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow".split()) + str(rng.randrange(300)) for _ in range(n)]


def copies():
    """Originals, copies with a few words changed, exact copies, and odd rows."""
    rng, rows = random.Random(5), [None, "", " \n", "one", "ONE", "one two", "one two"]
    for _ in range(12):
        base = prose(rng, rng.randrange(20, 200))
        for _ in range(rng.randrange(1, 7)):
            new = list(base)
            for _ in range(rng.randrange(3)):
                new[rng.randrange(len(new))] = "changed"
            rows += [" ".join(new)] * rng.randrange(1, 3)
    return rows


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rows = copies()
    frame = spark.createDataFrame([(k, t, None, None, k) for k, t in enumerate(rows)], DOCS)
    got = {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(frame, size=size, percent=percent).collect()}
    sets = []
    for text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_no_rows_give_no_components(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_common_lines_go_and_first_ones_can_stay(spark):
    rows = [(k, f"own {k}\n  Shared LINE\t\n\nown {k}" + "\nx" * 70 * (k == 2), None, None, 0) for k in range(4)] + [(9, None, None, None, 0), (10, "", None, None, 0)]
    frame = spark.createDataFrame(rows, DOCS)
    left = lambda **k: {r["doc_id"]: r["text"] for r in line_dedup.kept_lines(frame, line_dedup.keep_bitmaps(frame, min_documents=3, **k)).collect()}
    want = {k: f"own {k}\n\nown {k}" + "\nx" * 70 * (k == 2) for k in range(4)} | {9: None, 10: ""}
    assert left() == want
    assert left(keep_first=True) == want | {0: rows[0][1]}


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    item = "In the morning Anna buys 12 red apples and gives 5 of them to Bruno before school starts."
    texts = [f"Some words. {item} More words.", item.replace("12", "40").replace("Anna", "Carla").replace("5", "7"), item.upper()[:30], "Nothing to see in the morning here, only 12 red apples.", None, ""]
    frame = spark.createDataFrame([(k, t, None, None, 0) for k, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r[0], r[1]) for r in decontamination.contaminated(frame, bench).collect()} == {(0, 7), (1, 7)}


def test_secrets_reach_sensitive_names_through_constants():
    text = 'BASE = "q7-Zk29fLx0"\nname = "harmless-1234"\ndb_password = BASE\ntoken=token:abcdefg\napi_key: "k3y=Value9_x"\n'
    literals = {text[s.start : s.end] for s in secret_scan.literal_spans(text)}
    assert "q7-Zk29fLx0" in literals and "harmless-1234" not in literals
    fixed = [text[s.start : s.end] for s in secret_scan.base_spans(text)]
    assert fixed == ['api_key: "k3y=Value9_x']  # after `token=token` the scan goes on behind the match that failed
    assert secret_scan.base_spans("") == [] and secret_scan.literal_spans("") == []


def test_token_totals_follow_changes_and_count_a_batch_once(spark, tmp_path):
    row = lambda *r: spark.createDataFrame([r], "source string, lang string, n_documents long, n_tokens long").withColumn("tokenizer", F.lit("t"))
    ledger = str(tmp_path / "ledger")
    for batch, change in [("1", ("a", "en", 3, 30)), ("2", ("a", "en", -1, -12)), ("2", ("a", "en", -1, -12)), ("3", ("b", None, 1, 4)), ("4", ("b", None, -1, -4))]:
        token_counts.commit(row(*change), ledger, batch)
    assert [tuple(r) for r in token_counts.totals(spark, ledger).collect()] == [("a", "en", "t", 2, 18)]


@pytest.mark.parametrize("sizes", [[5], [0, 7000], [3, 5000, 900], [100, 40_000, 41_000, 3000]])
def test_schedule_places_every_token_once(sizes):
    import numpy as np

    ends = np.cumsum(sizes).tolist()
    plan, seen = Schedule(-(-ends[-1] // 2048), ends), set()
    for queue, size in enumerate(sizes):
        start = np.arange(0, size, 777)
        if size:
            _, _, length, window, offset = plan.pieces(queue, start, np.minimum(777, size - start))
            seen |= {(w, o + k) for n, w, o in zip(length.tolist(), window.tolist(), offset.tolist()) for k in range(n)}
    assert len(seen) == ends[-1]
    assert {w for w, _ in seen} == set(range(plan.windows)) and max(o for _, o in seen) < 2048
    assert all((w, o - 1) in seen for w, o in seen if o)
