"""Token files against the tokenizer itself. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopseg.llm import token_files
from shopseg.llm.tokenize import LowerCaseEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "Plain words, it's WE'LL don't 12,345 and 3.14!",
    "",
    None,
    " \t\r\n",
    "Été, ÀÖØ straße «ça va» – 10 €·20°…",
    "smile 😀 naïve café İstanbul ΣΑΣ 漢字 ½ x² a\x1cb a b",
    "before <|endoftext|> after <|startoftext|>x",
    "#$%^&*()_+ ''s 's'T ---\n\n\nend",
    "word " * 30_000 + "x" * 5000,
]


def test_encoder_equals_the_tokenizer():
    own, given = LowerCaseEncoder(PATH), Tokenizer.from_file(PATH)
    for text in filter(None, TEXTS):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == given.encode(text, add_special_tokens=False).ids, text[:60]


def expected(rows, end_id):
    tokenizer, start, out = Tokenizer.from_file(PATH), 0, []
    for key, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id], "<u4")
        out.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_files_give_back_every_document(spark, tmp_path):
    rows = [(7 * k % 31 - 9, text) for k, text in enumerate(TEXTS)] + [(40, "twice"), (40, "twice"), (None, "no id")]
    frame = spark.createDataFrame([(t, k, 1.5) for k, t in rows], "text string, doc_id long, start double").repartition(5)
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(frame, folder, PATH, end_id=2)
    got = token_files.read_token_files(spark, folder).select("doc_id", "start", (F.length("ids") / 4).cast("long"), F.crc32("ids")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), 2)


@pytest.mark.parametrize("end_id,width", [(2, 2), (70_000, 4)])
def test_width_follows_the_largest_id(spark, tmp_path, end_id, width):
    frame = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    token_files.write_token_files(frame, f"{tmp_path}/t", PATH, end_id=end_id)
    assert spark.read.parquet(f"{tmp_path}/t/manifest").first()["width"] == width
    assert np.frombuffer(token_files.read_token_files(spark, f"{tmp_path}/t").first()["ids"], "<u4")[-1] == end_id


def test_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/t", PATH, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/t").count() == 0
