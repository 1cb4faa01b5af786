"""SimHash groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkstat.llm import jobs, simhash


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    if words and not shingles:
        shingles = [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of_all_pairs(fps, distance):
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(fps):
            near = [label[j] for j, y in enumerate(fps) if (x ^ y).bit_count() <= distance]
            if min(near) < label[i]:
                label[i], changed = min(near), True
    return label


@pytest.mark.parametrize("limit", [simhash.GROUP_LIMIT, 20])
def test_links_connect_what_all_pairs_connect(spark, limit):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    fps = {0, 2 ** 64 - 1, *centres}
    for c in centres:
        for _ in range(14):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                c ^= 1 << b
            fps.add(c)
    centre = rng.getrandbits(64)
    fps |= {centre ^ (1 << a) ^ (1 << b) for a in range(10) for b in range(10)}
    fps = sorted(fps)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    links = simhash.near_links(df, 4, limit).collect()
    at = {x: i for i, x in enumerate(signed)}
    label = list(range(len(fps)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for r in links:
        a, b = at[r.a], at[r.b]
        assert (fps[a] ^ fps[b]).bit_count() <= 4
        a, b = sorted((root(a), root(b)))
        label[b] = a
    assert [root(i) for i in range(len(fps))] == groups_of_all_pairs(fps, 4)


def test_odd_texts(spark):
    rows = [(5, None), (3, ""), (9, " \t\n"), (1, "one two"), (2, "ONE  two"), (4, "É a b c d e"),
            (4, "É a b c d e"), (None, "one two"), (8, "long " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(0))
    out = simhash.near_duplicate_groups(df, "doc_id", "text").collect()
    got = sorted(((r.id, r.fingerprint % 2 ** 64, r.component_id) for r in out), key=str)
    text = dict(rows)
    text[None] = "one two"
    assert len(got) == len(rows)
    assert all(f == plain_fingerprint(text[i], 4) for i, f, _ in got)
    groups = {i: c for i, _, c in got}
    assert groups[5] == groups[3] == groups[9] == 3
    assert groups[1] == groups[2] == groups[None] == 1 and groups[4] == 4
    assert simhash.near_duplicate_groups(df.limit(0), "doc_id", "text").count() == 0


def test_documents_equal_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    fps = [plain_fingerprint(r.text, 4) for r in docs]
    want = groups_of_all_pairs(fps, 4)
    out = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, sf0001).collect()}
    for i, r in enumerate(docs):
        assert out[r.doc_id].fingerprint == f"{fps[i]:016x}"
        assert out[r.doc_id].component_id == docs[want[i]].doc_id
