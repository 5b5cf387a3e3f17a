"""Mixture of many small sources. All texts are made up for the tests."""

import os
from collections import Counter

import pytest

from shopseg.llm import packing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


@pytest.fixture
def pieces(spark, tmp_path, monkeypatch):
    """200 sources of ten documents, one source after another, and one large source."""
    monkeypatch.setattr(packing, "BIN_TOKENS", 5000)
    rows = [(k, f"s{k // 10:03}", "a b c d e f g h i " * 2) for k in range(2000)] + [(2000 + k, "large", "a b c " * 50) for k in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return packing.pack(frame, packing.tokenizer_path(), sequence_tokens=512).drop("ids").collect()


def test_small_sources_take_turns(pieces):
    last = max(p["sequence_id"] for p in pieces)
    early = {p["doc_id"] for p in pieces if p["doc_id"] < 2000 and p["sequence_id"] <= last // 2}
    of_source = Counter(doc // 10 for doc in early)
    assert len(of_source) == 200 and set(of_source.values()) <= {5, 6}


def test_every_token_has_one_place(pieces):
    taken = [(p["sequence_id"], p["offset"] + k) for p in pieces for k in range(p["length"])]
    tokens = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert len(tokens) == 2020 and len(taken) == len(set(taken)) == sum(tokens.values())
