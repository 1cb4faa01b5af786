"""Encoding equals the tokenizers library, and decoding returns the text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from linkstat.llm import bpe, jobs


@pytest.fixture(scope="module")
def vocabulary(spark):
    return jobs.default_vocabulary(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_texts():
    """Random strings over awkward alphabets, made up for the test."""
    rng = random.Random(3)
    alphabets = ["ab", "the nd", "aeiou'sltrevmd ", " \t\n\r\x0b\x0c\x1c\x1d\x85\xa0 ​",
                 "0123456789½²٣ ", "éüßñçÑÉ x", "日本語中文 ,。", "😀👩‍👧🏽é ", "#$%&|<>!?.,-_= a",
                 "".join(map(chr, range(32, 127)))]
    return ["".join(rng.choices(a, k=rng.randint(1, 60))) for a in alphabets for _ in range(60)]


def test_encoder_equals_the_library(vocabulary, library):
    encoder = bpe.Encoder(vocabulary)
    texts = made_up_texts() + [
        "", " ", "a" * 5_000, " " * 3_000 + "x", "=" * 2_001, "<|endoftext|>", "a<|endoftext|> b",
        "<|endoftext|><|endoftext|>", "<|endof", "\x00\x01\x7f"]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_odd_rows_round_trip(spark, vocabulary):
    rows = [(1, None), (2, ""), (3, "a <|endoftext|> b\n\n"), (3, "a <|endoftext|> b\n\n"),
            (None, "É日"), (4, "word " * 40_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS id")
    out = bpe.decode(bpe.encode(df, "doc_id", "text", vocabulary), vocabulary).collect()
    assert sorted(((r.id, r.decoded) for r in out), key=str) == sorted(
        ((i, t or "") for i, t in rows), key=str)
    assert bpe.encode(df.limit(0), "doc_id", "text", vocabulary).count() == 0
    broken = spark.createDataFrame([([vocabulary.merge("é".encode()[:1])[0]],), (None,)], "ids array<int>")
    assert sorted(r.decoded for r in bpe.decode(broken, vocabulary).collect()) == ["", "�"]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents_equal_the_library(spark, library, request, tables):
    folder = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = jobs.tokenize_documents(spark, folder).collect()
    assert len(out) >= len(texts)
    for r in out:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
