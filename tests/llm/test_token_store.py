"""Stored ids equal the tokenizers library's, and every document is found by its key."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkstat.llm import jobs, token_store

FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_words_encode_like_whole_texts(path, library):
    # Random strings over awkward alphabets, made up for the test.
    rng = random.Random(7)
    alphabets = ["ab's ", " \t\n\r\x0b\x0c\x1c\x85\xa0 ​xy", "ΣσςİIıÉé ", "日本 12½", "#!'t ve"]
    texts = ["".join(rng.choices(a, k=rng.randint(0, 40))) for a in alphabets for _ in range(200)]
    texts += ["a<|startoftext|>b", " \n", "<|STARTOFTEXT|> it's. A, b,. c.\td.e, ", "<|endoftext|> <|startoftext|>", "<|startoftext|", "x" * 5_000, " ́a"]
    with open(path, encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read(), "<u4")
    for text, packed in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_key_has_its_own_slot():
    for count in (1, 2, 1_000, 100_000):
        halves = np.random.default_rng(count).integers(0, 1 << 63, (count, 2)).astype("<u8")
        hashed = token_store.build_hash(halves)
        assert sorted(token_store.find_slots(halves, *hashed)) == [*range(count)]
        assert 64 * len(hashed[0]) < 5 * count + 1_000


def test_odd_rows(spark, path, library, monkeypatch):
    monkeypatch.setattr(token_store, "BUCKET_KEYS", 40)
    rows = [(n, f"text {n}") for n in range(300)] + [(None, "no key"), (7, None), (7, ""), (500, "long " * 50_000)]
    rows += [(9, "again")] * 50
    df = spark.createDataFrame(rows, "doc long, text string").selectExpr("*", "1 AS id", "2 AS row")
    store = token_store.write(df, "doc", "text", path, end_id=1)
    assert len(store.keys) > 5
    found = token_store.read(df, "doc", store).collect()
    expected = sorted((r[0] is not None, r[0], [*library.encode(r[1] or "").ids, 1]) for r in rows)
    assert sorted((r.id is not None, r.id, r.ids) for r in found) == expected
    place = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == place
        place += len(r.ids)
    assert [r.id for r in sorted(found, key=lambda r: r.start)] == [r[1] for r in expected]
    assert [*store.find([1_000, "7x"])] == [] and len([*store.find([9])]) == 51
    empty = token_store.write(df.limit(0), "doc", "text", path, end_id=1)
    assert token_store.read(df.limit(0), "doc", empty).count() == 0
    os.rename(f"{store.folder}/offsets-{store.shards[0]}.npy", f"{store.folder}/hidden")
    with pytest.raises(FileNotFoundError):
        [*token_store.TokenStore(**{f: getattr(store, f) for f in store.__dataclass_fields__}).find([None])]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents_equal_the_library(spark, library, request, tables):
    folder = request.getfixturevalue(tables)
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    out = {r.doc_id: r for r in jobs.store_documents(spark, folder).collect()}
    start = 0
    for r in docs:
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        row = out[r.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
