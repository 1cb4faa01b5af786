"""Removed words equal those of a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from linkstat.llm import jobs, substrings


def plain_removal(docs, length):
    split = [(i, (t or "").encode().split()) for i, t in docs]
    times = Counter(tuple(w[i:i + length]) for _, w in split for i in range(len(w) - length + 1))
    out = []
    for doc, words in split:
        gone = {i + k for i in range(len(words) - length + 1)
                if times[tuple(words[i:i + length])] > 1 for k in range(length)}
        out.append((doc, len(words), len(gone),
                    b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def joined(text):
    return b" ".join(text.encode().split()).decode()


@pytest.mark.parametrize("length,limit", [(7, substrings.BUCKET_LIMIT), (7, 3), (3, 3)])
def test_made_up_texts(spark, length, limit):
    rng = random.Random(length)
    words = [*"abcdefghij", "É", "x y", "the", "The"]
    passage = " ".join(rng.choices(words, k=3 * length))
    docs = [(i, "\n ".join(rng.choices(words, k=rng.randint(0, 80)))) for i in range(40)]
    docs += [(100 + i, f"n{i} m{i} {passage} o{i}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "a b c"), (203, "a b c"), (204, "z " * 900), (205, "p q " * 20),
             (None, passage), (7, passage), (7, passage)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS id")
    out = substrings.remove_repeated_passages(df, "doc_id", "text", length, limit).collect()
    assert sorted(((*r[:3], joined(r.text)) for r in out), key=str) == plain_removal(docs, length)
    texts = {r.id: r.text for r in out}
    assert texts[202] == "a b c" or length == 3
    assert substrings.remove_repeated_passages(df.limit(0), "doc_id", "text").count() == 0


def test_documents_equal_a_plain_count(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in plain_removal(docs, 35)]
    got = [tuple(r) for r in jobs.remove_repeated_passages(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(r[2] for r in got)
