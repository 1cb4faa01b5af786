"""Shards follow from the key alone, and slots number each shard without gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from linkstat.llm import jobs, sharding


def plain_jump_hash(key: int, shards: int) -> int:
    """One key at a time, as the paper states it."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_vectorised_hash_equals_the_plain_one():
    keys = [0, 1, 2 ** 64 - 1, 2 ** 63, 42, *range(1000, 3000, 7)]
    for shards in (1, 2, 40, 41, 1000):
        got = sharding.jump_hash(np.array(keys, np.uint64), shards)
        assert got.tolist() == [plain_jump_hash(k, shards) for k in keys]


def test_odd_rows_get_gapless_slots(spark):
    rows = [(i, "x", 9) for i in range(300)] + [(None, "a", 1), (None, "a", 1), (7, "x", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    out = sharding.assign_shards(df, "doc_id", shards=5, cells=3).collect()
    assert len(out) == len(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in out if r.doc_id is None}) == 1


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(df, "doc_id", shards=4).count() == 0


def test_every_document_is_placed(spark, sf001):
    out = jobs.shard_documents(spark, sf001).toPandas()
    assert out.doc_id.is_unique and set(out.shard) <= set(range(40))
    assert (out.groupby("shard").slot.max() + 1 == out.groupby("shard").size()).all()
    moved = out[out.shard != out.grown_shard]
    assert 0 < len(moved) < 0.08 * len(out) and set(moved.grown_shard) == {40}
    assert max(Counter(out.shard).values()) < 3 * len(out) / 40
