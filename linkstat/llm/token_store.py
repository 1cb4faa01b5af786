"""Token ids in binary files, with an index that finds a document by its key.

``write`` encodes texts in ascending order of their keys.  Each task writes
one shard: the ids of its documents without anything between them, and
where each document begins.  An index maps keys to places in the shards.
It is dealt into buckets by key; each holds a minimal perfect hash, which
gives every key a slot of its own in a table without gaps, and in the slot
the key's fingerprint, by which unknown keys are told apart.

The hash is built in levels: keys that have a bit of the first level for
themselves are settled, the others try the next, smaller level.  A key's
slot is the number of set bits before its own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkstat.llm.shared_arrays import MappedArrays, new_folder, save, whole_file
from linkstat.llm.tables import text_slices
from linkstat.llm.word_memory import WordMemory
from linkstat.sources.sinks import materialize

#: Keys in a bucket of the index, on average.
BUCKET_KEYS = 1_000_000
#: Words that a Python worker remembers, and as many older ones.
MEMORY = 500_000
#: Between the bits of a level and the keys that are left for it.
ROOM = 2

ENTRY = np.dtype([("fingerprint", "<u8"), ("shard", "<u4"), ("row", "<u8"), ("documents", "<u8")])


class WordEncoder:
    """Encodes texts, one word at a time if the tokenizer drops case and white space.

    Such a tokenizer never joins what white space parts, nor a word and the
    mark after it, so the ids of a text are those of its words and marks.
    Texts with special tokens in them are encoded whole.
    """

    def __init__(self, definition: str, kind: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.code = "H" if kind == "<u2" else "I"
        self.special = [t["content"].encode().lower() for t in json.loads(definition)["added_tokens"]]
        self.memory = WordMemory(lambda words: self._encode_whole([w.decode() for w in words]), MEMORY)
        whole, *words = self._encode_whole([" Ab,\nc. ", "ab", ",", "c", "."])
        self.by_word = whole == b"".join(words)

    def _encode_whole(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text, from the tokenizer."""
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array(self.code, encoding.ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text."""
        words: list[list[bytes] | None] = []
        for text in texts:
            data = (text or "").encode().lower()
            by_word = self.by_word and not any(s in data for s in self.special)
            words.append(MARK.sub(rb" \1", data).split() if by_word else None)
        self.memory.learn(parts for parts in words if parts)
        others = self._encode_whole([text or "" for text, parts in zip(texts, words) if parts is None])
        for parts in words:
            yield next(others) if parts is None else b"".join(map(self.memory.__getitem__, parts))


#: A full stop or comma that ends a word.
MARK = re.compile(rb"(?<=[a-z])([.,])(?=\s)")


@lru_cache(maxsize=2)
def _encoder(definition: str, kind: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return WordEncoder(definition, kind)


def key_hash(key: Any) -> bytes:
    """128-bit hash of a key; null is a key of its own."""
    return xxhash.xxh3_128_digest(b"\xff" if key is None else str(key).encode())


def _halves(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


def _places(halves: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bit of each key among the ``bits`` of a level."""
    mixed = (halves[:, 0] + np.uint64(level) * (halves[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)


def build_hash(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of all levels as 64-bit words, set bits before each word, and first word of each level."""
    left, levels = halves, []
    while len(left):
        words = ROOM * len(left) // 64 + 1
        places = _places(left, len(levels), 64 * words)
        alone = np.bincount(places, minlength=64 * words) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = left[~alone[places]]
    bits = np.concatenate([*levels, np.zeros(1, "<u8")])
    before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]))
    return bits, before, np.cumsum([0, *map(len, levels)])


def find_slots(halves: np.ndarray, bits: np.ndarray, before: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 for some that were not there when the hash was built."""
    slots = np.full(len(halves), -1)
    left = np.arange(len(halves))
    for level, (start, stop) in enumerate(zip(levels, levels[1:])):
        places = _places(halves[left], level, 64 * int(stop - start))
        word, bit = start + places // 64, (places % 64).astype(np.uint64)
        found = (bits[word] >> bit & np.uint64(1)).astype(bool)
        lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
        slots[left[found]] = (before[word] + np.bitwise_count(lower))[found]
        left = left[~found]
    return slots


@dataclass
class TokenStore:
    """Written token files: their folder, and for each shard in order its documents and ids."""

    folder: str
    kind: str  # of the ids in the files
    shards: np.ndarray
    documents: np.ndarray
    starts: np.ndarray  # ids in earlier shards
    keys: np.ndarray  # in each bucket of the index

    @cached_property
    def arrays(self) -> MappedArrays:
        return MappedArrays(self.folder, self.kind)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "arrays"}

    def _document(self, place: int, row: int) -> tuple[int, np.ndarray]:
        """Ids in earlier documents, and the ids, of a document of the shard at ``place``."""
        shard = int(self.shards[place])
        start, stop = self.arrays[f"offsets-{shard}"][row:row + 2]
        return int(self.starts[place] + start), self.arrays[f"ids-{shard}.bin"][start:stop]

    def find(self, keys: list[Any]) -> Iterator[tuple[Any, int, np.ndarray]]:
        """``(key, start, ids)`` of every document under each of ``keys``; none for unknown keys."""
        hashes = [key_hash(k) for k in keys]
        halves = _halves(hashes)
        bucket = np.array([zlib.crc32(h) % len(self.keys) for h in hashes], np.int64)
        entries = np.zeros(len(keys), ENTRY)
        for b in np.unique(bucket[self.keys[bucket] > 0]):
            at = np.flatnonzero(bucket == b)
            slots = find_slots(halves[at], *(self.arrays[f"{name}-{b}"] for name in ("bits", "before", "levels")))
            at, slots = at[slots >= 0], slots[slots >= 0]
            found = self.arrays[f"entries-{b}"][slots]
            known = found["fingerprint"] == halves[at, 1]
            entries[at[known]] = found[known]
        for key, entry in zip(keys, entries):
            place, row = int(np.searchsorted(self.shards, entry["shard"])), int(entry["row"])
            for _ in range(int(entry["documents"])):
                while row == self.documents[place]:  # the key's documents go on in the next shard
                    place, row = place + 1, 0
                yield key, *self._document(place, row)
                row += 1


def _write_shard(folder: str, kind: str, end_id: int, definition: Broadcast):
    """Write a task's documents as one shard; return their places."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, kind)
        shard = TaskContext.get().partitionId()
        end, width = np.array([end_id], kind).tobytes(), np.dtype(kind).itemsize
        sizes: list[np.ndarray] = []
        row = 0
        with ExitStack() as files:
            file = None
            for batch in text_slices(batches):
                file = file or files.enter_context(whole_file(folder, f"ids-{shard}.bin"))
                packed = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
                file.write(b"".join(packed))
                sizes.append(np.array([len(p) // width for p in packed]))
                hashes = [key_hash(k) for k in batch.column("id").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array([shard] * len(hashes)),
                     pa.array(range(row, row + len(hashes))), pa.array(sizes[-1])],
                    names=["key", "shard", "row", "tokens"])
                row += len(hashes)
        if row:
            save(folder, f"offsets-{shard}", np.cumsum(np.concatenate([[0], *sizes])))
    return written


def _write_index(folder: str):
    """Write the hash and the entries of every bucket; return how many keys each has."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, group in groupby(rows, itemgetter(0)):
            hashes, shards, places, documents = zip(*(row[1:] for row in group))
            halves = _halves([*hashes])
            hashed = build_hash(halves)
            entries = np.zeros(len(halves), ENTRY)
            entries[find_slots(halves, *hashed)] = np.rec.fromarrays(
                [halves[:, 1], shards, places, documents], dtype=ENTRY)
            for name, values in zip(("bits", "before", "levels", "entries"), (*hashed, entries)):
                save(folder, f"{name}-{bucket}", values)
            yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([len(halves)])],
                                             names=["bucket", "keys"])
    return written


def write(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int) -> TokenStore:
    """Encode every text with the tokenizer file at ``tokenizer`` and write ids and index.

    ``end_id`` follows the ids of every document.  Documents are in
    ascending order of ``id_col``, nulls first; those with equal keys stand
    together, so repeated rows stay.  A null or empty text has only its end.
    An empty table gives a store without documents.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    kind = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    folder = new_folder(spark, "token-store")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    places = materialize(ordered.mapInArrow(
        _write_shard(folder, kind, end_id, spark.sparkContext.broadcast(definition)),
        "key binary, shard long, row long, tokens long"), "token-places")
    # One short row for each shard.
    shards = sorted(places.groupBy("shard").agg(F.count("*"), F.sum("tokens")).collect())
    shard, documents, tokens = np.array([*map(tuple, shards)], np.int64).reshape(-1, 3).T
    buckets = int(documents.sum()) // BUCKET_KEYS + 1
    keys = places.groupBy("key").agg(F.min(F.struct("shard", "row")).alias("first"), F.count("*").alias("documents"))
    dealt = keys.select((F.crc32("key") % buckets).alias("bucket"), "key", "first.shard", "first.row", "documents")
    index = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _write_index(folder), "bucket long, keys long")
    counts = np.zeros(buckets, np.int64)
    for bucket, keys_in_it in index.collect():  # one row for about a million keys
        counts[bucket] = keys_in_it
    return TokenStore(folder, kind, shard, documents, np.cumsum(tokens) - tokens, counts)


def _found(keys: DataFrame, key_col: str, store: TokenStore) -> tuple[DataFrame, str]:
    """Distinct keys in order, so that each task reads neighbouring documents."""
    rows = keys.select(F.col(f"`{key_col}`").alias("id")).distinct().sort("id")
    return rows, f"id {rows.schema['id'].dataType.simpleString()}, start long"


def read(keys: DataFrame, key_col: str, store: TokenStore) -> DataFrame:
    """``id``, ``start`` and ``ids`` of every document under the keys.

    ``start`` counts the ids of all documents before.  A key that the store
    does not hold gives no row; a key given twice is read once.
    """
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = [*store.find(batch.column("id")[part:part + 500].to_pylist())]
                if rows:
                    key, start, found = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, batch.schema.field("id").type), pa.array(start),
                         pa.array([x.astype(np.int64) for x in found], pa.list_(pa.int64()))],
                        names=["id", "start", "ids"])

    rows, schema = _found(keys, key_col, store)
    return rows.mapInArrow(ids, f"{schema}, ids array<long>")


def checksums(keys: DataFrame, key_col: str, store: TokenStore) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document under the keys.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers,
    whatever their width in the files.  Keys are treated as by ``read``.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for key, start, ids in store.find(batch.column("id").to_pylist())]
            if rows:
                key, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, batch.schema.field("id").type), *map(pa.array, numbers)],
                    names=["id", "start", "n_tokens", "ids_crc32"])

    rows, schema = _found(keys, key_col, store)
    return rows.mapInArrow(summed, f"{schema}, n_tokens long, ids_crc32 long")
