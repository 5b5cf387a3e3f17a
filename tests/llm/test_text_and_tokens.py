"""Vectorised text reading and token ids against plain versions. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopseg.llm.counts import row_counts
from shopseg.llm.text import text_runs, words

ODD = ["", None, " ", "\n", "a", "é\tb\n\nb ", "a b c a b c\na b c\na b c", "#x |y| <z>\r\nq", "ü" * 5000, " \x0b\x0c lead", "last\n"]


def texts(n=300):
    rng = random.Random(3)
    bits = ["the", "The", " ", "  ", "\n", "ab", "é", "ß", "'s", "'re", "12", "3.5", "#", "$$", "\t", ",", "…", "日本", "²", "😀", " ", "it's", "''s", "x_y", "<|endoftext|>"]
    return ODD + ["".join(rng.choices(bits, k=rng.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("run_bytes", [16, 1 << 20])
def test_counts_equal_plain_ones(run_bytes):
    got = {}
    for run in text_runs(pa.array(texts()), run_bytes):
        for name, values in row_counts(run).items():
            got.setdefault(name, []).extend(values.tolist())
    for k, text in enumerate(t or "" for t in texts()):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = Counter(grams)
        covered = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        filled = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(covered))
        assert tuple(got[c][k] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, text


def test_equal_words_have_equal_hashes_everywhere():
    by_hash = {}
    for run in text_runs(pa.array(texts()), 64):
        found = words(run, lower=True)
        for h, a, b in zip(found.hash, found.start, found.end):
            by_hash.setdefault(bytes(run.data[a:b]).lower(), set()).add(int(h))
    assert all(len(h) == 1 for h in by_hash.values())
    assert len(set().union(*by_hash.values())) == len(by_hash)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_ids_equal_the_tokenizers_own():
    from shopseg.llm.tokenize import Encoder

    own = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most_words=50)
    for text in (t or "" for t in texts(3000)):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text
