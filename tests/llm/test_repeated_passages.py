"""Removal of repeated byte strings against a brute-force version. All texts are made up for the test."""

import random

from shopseg.llm.repeated_passages import without_repeats


def brute(texts, size=50):
    seen, out = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone, own = [False] * len(data), set()
        for i in range(len(data) - size + 1):
            own.add(data[i : i + size])
            if data[i : i + size] in seen:
                gone[i : i + size] = [True] * size
        seen |= own
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(9)
    passage = lambda n: "".join(rng.choices("abcde fghé\n", k=n))
    shared = [passage(n) for n in (49, 50, 51, 200)] + ["ab" * 60, "z" * 300]
    texts = {k: "".join(rng.choice([passage(rng.randrange(80)), rng.choice(shared)]) for _ in range(6)) for k in range(60)}
    texts |= {60: texts[3], 61: None, 62: "", 63: "z" * 49, 64: "z" * 50, 65: passage(40)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in without_repeats(frame).collect()} == brute(texts)
    assert without_repeats(frame.filter("false")).count() == 0


def shuffled_bytes(frame):
    """What the shuffles of a frame wrote when it was collected."""
    total, left = 0, [frame._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            left.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            left.append(node.plan())
        elif name != "ReusedExchangeExec":
            written = node.metrics().get("shuffleBytesWritten")
            total += written.get().value() if written.isDefined() else 0
            left += [node.children().apply(k) for k in range(node.children().size())]
    return total


def test_shuffles_stay_below_twice_the_text(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [(k, " ".join(rng.choices(words, k=500))) for k in range(1500)]
    left = without_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert len(left.collect()) == len(texts)
    assert 0.5 < shuffled_bytes(left) / sum(len(text) for _, text in texts) < 1.8
