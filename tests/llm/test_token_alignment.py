"""Aligned tokens equal those that whole texts give by their tokens' bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkstat.llm import jobs, token_alignment
from linkstat.llm.bpe import byte_letters

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


@pytest.fixture(scope="module")
def plain(files):
    """Groups and links of a whole text, from the bytes of its tokens alone."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = byte_letters()

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return [], []
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        data = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [*map(piece, ids[1])]]
        if any(b"".join(d) != (" " + text).encode() for d in data):
            return [], []
        ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, d)))} for d in data]
        found, links, start = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            stop = ends[0][end], ends[1][end]
            found.append("|".join(",".join(map(str, x[i:j])) for x, i, j in zip(ids, start, stop)))
            links.append((ids[0][stop[0] - 1], ids[1][stop[1] - 1]))
            start = stop
        return found, links
    return groups


ODD = ["", " ", "a", " a  b ", "née 日本語 𝕏𝕏 👩‍👧🏽", "tab\tand\n\nline  end \n", "<|endoftext|> </s> <0x41>",
       "a▁b", "x" * 3_000, "don't   stop", "\x00 \x1f a\x85b\xa0c　d", "½ ﬁ é", "日 本 é è"]


def test_odd_texts(spark, files, plain):
    rows = [(n, text) for n, text in enumerate(ODD)] + [(None, None), (3, ODD[3]), (99, "word été " * 20_000)]
    df = spark.createDataFrame(rows, "doc int, text string").selectExpr("*", "1 AS id", "2 AS links")
    out = token_alignment.align(df, "doc", "text", *files).collect()
    assert sorted((str(r.id), r.groups) for r in out) == sorted(
        (str(i), ";".join(plain(text)[0])) for i, text in rows)
    assert token_alignment.align(df.limit(0), "doc", "text", *files).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents(spark, plain, request, tables, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 50_000)
    folder = request.getfixturevalue(tables)
    docs = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    times = Counter(link for _, links in docs.values() for link in links)
    most = {}
    for (_, b), n in times.items():
        most[b] = max(n, most.get(b, 0))
    for r in jobs.align_tokenizers(spark, folder).collect():
        groups, links = docs[r.doc_id]
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert r.n_a == sum(len(g.split("|")[0].split(",")) for g in groups)
        assert r.n_b == sum(len(g.split("|")[1].split(",")) for g in groups)
        assert r.n_best == sum(times[link] == most[link[1]] for link in links)
        assert r.count_sum == sum(times[link] for link in links)
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
