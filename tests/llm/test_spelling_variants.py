"""Spelling variants against comparing all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopseg.llm import spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(texts):
    fold = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    form, rows = {}, {}
    for w in n:
        others = [v for v in n if near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
        rows[w] = len(others)
    root = lambda w: root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n[w], rows[w], n.get(form[w])) for w in n)


def words_of(rng):
    """Words that share letters, with changes of one letter, often repeated ones or at an end."""
    out = []
    for _ in range(60):
        word = "".join(rng.choice("aabeéÉnrstÿ") for _ in range(rng.randrange(5, 12)))
        for _ in range(rng.randrange(1, 9)):
            at, new = rng.choice([0, len(word) - 1, rng.randrange(len(word))]), rng.choice("aénsZ")
            out += [rng.choice([word[:at] + new + word[at:], word[:at] + word[at + 1 :], word[:at] + new + word[at + 1 :], word])] * rng.choice([1, 2, 3, 5, 9, 20, 44])
            word = rng.choice([word, out[-1]])
    rng.shuffle(out)
    return out


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = words_of(rng)
    texts = [rng.choice(" ,\n1_").join(words[k : k + 40]) for k in range(0, len(words), 40)] + [None, "", "a b", "x" * 6000 + " " + ("y" * 5000 + " ") * 3]
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "n long, text string, word int").repartition(4)
    want = expected(texts)
    got = spelling_variants.spelling_variants(spelling_variants.word_counts(frame))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_words(spark):
    frame = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(frame)).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(frame.filter(F.lit(False)))).count() == 0


def test_signatures_are_not_sent_through_the_driver(spark):
    words = spark.createDataFrame([("letters",), ("leters",)], "word string")
    found = spelling_variants.near_words(words)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("leters", "letters")]
