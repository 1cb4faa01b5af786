"""Near-duplicate groups of texts by SimHash fingerprint.

A text's 64-bit fingerprint holds, for each bit, the majority over the
hashes of its word shingles; texts that share most shingles differ in few
bits.  All pairs within a bit distance ``d`` are found by equality alone.
The 64 bits are cut into ``d // 2 + 1`` segments, so that one segment of any
such pair differs in at most one bit, and every fingerprint is indexed once
for each bit of each segment with that bit left out.  A pair then shares an
index key, and every candidate is verified by its full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstat.llm.components import connected_components
from linkstat.llm.tables import text_slices
from linkstat.sources.sinks import materialize

#: Seed of the shingle hash.
HASH_SEED = 42
#: Most fingerprints of one index key that meet in one task; larger groups
#: are dealt into blocks.
GROUP_LIMIT = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits over the hashes of all word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words + 1, 1)
    stops = ends[min(shingle_words, len(words)) - 1:][:last] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED)
                       for i, j in zip(starts[:last].tolist(), stops.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 65_536):
        part = hashes[i:i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (a signed 64-bit value) of every row."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                names=["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long")


def _index(distance: int):
    """Index keys of fingerprints: every segment, with one bit left out at a time."""
    segments = [part.tolist() for part in np.array_split(np.arange(64), distance // 2 + 1)]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            for segment in segments:
                for bit in segment:
                    rest = np.uint64(sum(1 << i for i in segment if i != bit))
                    key = _mix((fp & rest) ^ _mix(np.array([rest])))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("fp"), pa.array(key.view(np.int64))], names=["fp", "key"])
    return keyed


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _spanning_links(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join every two fingerprints of a group that are connected within it.

    Fingerprints leave the set still to be reached as soon as one link
    reaches them, so a dense group costs few comparisons and never more
    links than members.
    """
    found = []
    left = fps
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                reached = left[near]
                found.append((np.full(len(reached), node), reached))
                frontier.extend(reached)
                left = left[~near]
    return found


def _link(distance: int, limit: int | None = None):
    """Links within each run of equal keys; members of a run over ``limit`` are passed on.

    A row with ``b`` is a link; one without is a member ``a`` of group ``key``.
    """
    def row(a, b=None, key=None):
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none if x is None else pa.array(x.view(np.int64)) for x in (a, b, key)],
            names=["a", "b", "key"])

    def close(parts):
        links = _spanning_links(np.unique(np.concatenate(parts)), distance)
        if links:
            yield row(*(np.concatenate(side) for side in zip(*links)))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, current = [], 0, None  # of the run that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            fp, key = (batch.column(c).to_numpy().view(np.uint64) for c in ("fp", "key"))
            cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
            starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(key)]))
            sizes = stops - starts
            # Most runs hold one or two members: all pairs of the batch are compared at once.
            whole = (starts > 0) & (stops < len(key))
            first = starts[whole & (sizes == 2)]
            near = np.bitwise_count(fp[first] ^ fp[first + 1]) <= distance
            if near.any():
                yield row(fp[first[near]], fp[first[near] + 1])
            for i in np.flatnonzero(~whole | (sizes > 2)):
                part = fp[starts[i]:stops[i]]
                if key[starts[i]] != current:
                    if parts:
                        yield from close(parts)
                    parts, held, current = [], 0, key[starts[i]]
                parts.append(part)
                held += len(part)
                if limit is not None and held > limit:
                    for part in parts:
                        yield row(part, key=np.full(len(part), current))
                    parts = []
        if parts:
            yield from close(parts)
    return linked


def near_links(distinct: DataFrame, distance: int, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``distinct`` has one long column ``fp`` without repeats.  The links
    hold a path between any two fingerprints that are so connected; a pair
    inside a dense group need not have its own link.

    One task holds the fingerprints of one key, 8 bytes each.  A group of
    more than ``limit`` is dealt into blocks of about half that size, and
    every two blocks meet in a task of their own.
    """
    def linked(keyed: DataFrame, at_most: int | None) -> DataFrame:
        return materialize(keyed.repartition("key").sortWithinPartitions("key")
                           .mapInArrow(_link(distance, at_most), "a long, b long, key long"),
                           "simhash-links")

    out = linked(distinct.select("fp").mapInArrow(_index(distance), "fp long, key long"), limit)
    links = out.where("b is not null").select("a", "b")
    large = out.where("b is null").select(F.col("a").alias("fp"), "key")
    if large.isEmpty():
        return links
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") * 2 / limit).alias("blocks"))
    dealt = large.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("fp"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.col("blocks") - 1)))
    pairs = met.select("fp", F.xxhash64("key", F.least("own", "other"),
                                        F.greatest("own", "other")).alias("key"))
    return links.union(linked(pairs, None).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str,
                          shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the row's own
    included (null only if all of them are null).  Letters A-Z count as
    lower case and words are separated by ASCII white space.  A null or
    empty text has fingerprint 0 and is linked like any other.  Repeated
    rows stay; an empty table gives no rows; further columns are ignored.

    Equal fingerprints are one node from the start, so exact copies cost
    one row each.  Only fingerprints, never texts, are shuffled.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "simhash-rows")
    nodes = materialize(rows.groupBy(F.col("fingerprint").alias("fp"))
                        .agg(F.min("id").alias("first")), "simhash-nodes")
    labels = connected_components(near_links(nodes.select("fp"), distance))
    labelled = (nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
                .withColumn("label", F.coalesce("label", "fp")))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    of_fp = labelled.join(smallest, "label").select(
        F.col("fp").alias("fingerprint"), "component_id")
    return rows.join(of_fp, "fingerprint").select("id", "fingerprint", "component_id")
