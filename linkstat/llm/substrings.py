"""Removing word passages that occur more than once in a corpus.

Every window of ``length`` words has a minimiser: the least, by hash, of the
short word groups in it.  Consecutive windows with the same minimiser travel
as one string to the minimiser's bucket, so a window costs a fraction of its
text.  Equal windows have equal minimisers and meet in one bucket, where
sorting puts them side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkstat.llm.tables import key_runs, small, text_slices
from linkstat.sources.sinks import materialize

#: Words of the groups among which minimisers are chosen.
MINIMISER_WORDS = 5
#: Strings of one bucket that are sorted at once; the windows of larger
#: buckets are counted one by one, each under its own key.
BUCKET_LIMIT = 20_000


def minimiser_runs(words: list[bytes], length: int, group: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first window, end of the run, hash of the minimiser.

    A run's windows share the place of the minimiser, not only its words,
    so no two of them are equal.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - group + 1
    groups = np.zeros(count, np.uint64)
    for i in range(group):
        groups = (groups ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        groups ^= groups >> np.uint64(32)
    # Ranked by the upper half of the hash, then from the left.
    least = (groups & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    width, size = length - group + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    place = least & np.uint64(0xFFFFFFFF)
    starts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    return starts, np.concatenate((starts[1:], [len(place)])), groups[place[starts]]


#: A place in a text: its key and a word number, packed without gaps.
PLACE = np.dtype([("text_key", "V16"), ("start", "<u4")])


def _pack(length: int):
    """Minimiser runs: bucket, the words that the run's windows cover, and its places.

    Equal runs of the texts at hand are one row, so that a passage of many
    texts is sent a few times only.  One with several places comes as two
    rows, the first place and the others: what repeats has two rows or more.
    """
    group = min(MINIMISER_WORDS, length)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4_000_000):
            runs: dict[bytes, tuple[int, list[bytes]]] = {}
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                words = (text.as_py() or "").encode().split()
                if len(words) < length:
                    continue
                starts, stops, hashes = minimiser_runs(words, length, group)
                joined = b" ".join(words)
                at = np.cumsum([0, *(len(w) + 1 for w in words)])
                ends = at[stops + length - 1] - 1
                for start, i, j, bucket in zip(starts.tolist(), at[starts].tolist(), ends.tolist(),
                                               hashes.view(np.int64).tolist()):
                    runs.setdefault(joined[i:j], (bucket, []))[1].append(
                        key + start.to_bytes(4, "little"))
            rows = [(bucket, words, b"".join(part)) for words, (bucket, places) in runs.items()
                    for part in (places[:1], places[1:]) if part]
            if rows:
                buckets, strings, places = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(buckets, pa.int64()), pa.array(strings, pa.binary()),
                     pa.array(places, pa.binary())], names=["bucket", "words", "places"])
    return packed


def _windows(words: bytes, length: int) -> list[bytes]:
    """All windows of a packed string."""
    parts = words.split(b" ")
    at = [0]
    for part in parts:
        at.append(at[-1] + len(part) + 1)
    return [words[at[i]:at[i + length] - 1] for i in range(len(parts) - length + 1)]


def _spans(places: list[bytes], firsts: list[int], sizes: list[int]) -> list[pa.Array]:
    """Text keys, starts and ends of the spans that begin some words after packed places."""
    at = np.frombuffer(b"".join(places), PLACE)
    counts = [len(p) // PLACE.itemsize for p in places]
    starts = at["start"].astype(np.int64) + np.repeat(firsts, counts)
    keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(at), [None, pa.py_buffer(np.ascontiguousarray(at["text_key"]))])
    return [keys.cast(pa.binary()), pa.array(starts), pa.array(starts + np.repeat(sizes, counts))]


def _repeated(length: int, limit: int):
    """Repeated spans of every bucket; strings of buckets over ``limit`` are passed on."""
    names = ["text_key", "start", "stop", "words", "places"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, whole in key_runs(batches, "bucket", limit):
            if not whole:
                for part in parts:
                    none = [pa.nulls(len(part), t) for t in (pa.binary(), pa.int64(), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*none, part["words"], part["places"]], names=names)
                continue
            rows = defaultdict(list)
            for part in parts:
                for words, places in zip(part["words"].to_pylist(), part["places"].to_pylist()):
                    rows[words].append(places)
            by_words = {words: b"".join(places) for words, places in rows.items()}
            repeated = {(w, i) for w, places in by_words.items() if len(places) > PLACE.itemsize
                        for i in range(len(_windows(w, length)))}
            if len(by_words) > 1:
                windows = sorted((window, w, i) for w in by_words
                                 for i, window in enumerate(_windows(w, length)))
                for _, same in groupby(windows, key=lambda x: x[0]):
                    same = list(same)
                    if len(same) > 1:
                        repeated.update((w, i) for _, w, i in same)
            spans = []
            for words, first in repeated:
                if (words, first - 1) in repeated:
                    continue  # inside a span that begins earlier
                last = first
                while (words, last + 1) in repeated:
                    last += 1
                spans.append((by_words[words], first, last - first + length))
            if spans:
                columns = _spans(*map(list, zip(*spans)))
                none = pa.nulls(len(columns[0]), pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, none, none], names=names)
    return found


def _single_windows(length: int):
    """Every window of packed strings, by a 128-bit hash, with its place in the string."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1_000_000):
            rows = [(xxhash.xxh3_128_digest(window), i, places)
                    for words, places in zip(batch["words"].to_pylist(), batch["places"].to_pylist())
                    for i, window in enumerate(_windows(words, length))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.binary(), pa.int64(), pa.binary()))],
                names=["window", "first", "places"])
    return cut


def _unpack(length: int):
    """Spans of single windows."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                firsts = batch["first"].to_pylist()
                yield pa.RecordBatch.from_arrays(
                    _spans(batch["places"].to_pylist(), firsts, [length] * len(firsts)),
                    names=["text_key", "start", "stop"])
    return unpacked


def repeated_spans(texts: DataFrame, length: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Word spans ``start`` to ``stop`` of ``texts`` that windows occurring twice or more cover.

    ``texts`` has a ``text_key`` of 16 bytes and ``text``.  Spans may overlap.
    """
    span = "text_key binary, start long, stop long"
    packed = texts.select("text_key", "text").mapInArrow(
        _pack(length), "bucket long, words binary, places binary")
    out = materialize(packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _repeated(length, limit), f"{span}, words binary, places binary"), "repeated-spans")
    spans = out.where("words IS NULL").select("text_key", "start", "stop")
    large = out.where("words IS NOT NULL")
    if large.isEmpty():
        return spans
    single = materialize(large.select("words", "places").mapInArrow(
        _single_windows(length), "window binary, first long, places binary"), "single-windows")
    times = F.sum(F.octet_length("places")) / PLACE.itemsize
    twice = single.groupBy("window").agg(times.alias("times")).where("times > 1").select("window")
    more = single.join(twice, "window", "left_semi").select("first", "places")
    return spans.union(more.mapInArrow(_unpack(length), span))


def merge_spans(spans: DataFrame) -> DataFrame:
    """The union of each text's spans as an array ``spans`` of disjoint ones, in order."""
    ordered = Window.partitionBy("text_key").orderBy("start")
    reached = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    parts = (spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
             .withColumn("part", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("text_key", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    return parts.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str, length: int = 35,
                             limit: int = BUCKET_LIMIT) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``text`` of every row, without repeated passages.

    Each word inside a window of ``length`` consecutive words that also
    begins anywhere else, in the same or another row, is removed, and the
    words left are joined by one space; a text that loses none stays as it is.  Windows are judged on the input, so no
    copy of a passage stays.  Words are separated by ASCII white space and
    compared as they are written.  A null or empty text has no words, one of
    fewer than ``length`` words is left whole.  Repeated rows stay and count
    as copies; an empty table gives no rows; further columns are ignored.

    Of texts that occur several times only one copy is searched.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"),
                       F.unhex(F.md5(text)).alias("text_key"))
    copied = (rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
              .where("copies > 1").checkpoint())
    searched = rows.join(small(copied), "text_key", "left").where("copies IS NULL OR id <=> first")
    spans = merge_spans(repeated_spans(searched, length, limit)).checkpoint()
    joined = (rows.join(small(copied.select("text_key", "copies")), "text_key", "left")
              .join(small(spans, 1 + F.size("spans")), "text_key", "left")
              .select("id", "text", F.col("copies").isNotNull().alias("copied"),
                      F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total, removed, texts = [], [], []
            for row in batch.select(["text", "copied", "starts", "stops"]).to_pylist():
                words = row["text"].encode().split()
                kept = words
                if row["copied"] and len(words) >= length:
                    kept = []
                elif row["starts"]:
                    kept, at = [], 0
                    for start, stop in zip(row["starts"], row["stops"]):
                        kept += words[at:start]
                        at = max(at, stop)
                    kept += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode() if len(kept) < len(words) else row["text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], names=["id", "n_words", "n_removed", "text"])

    schema = (StructType().add("id", rows.schema["id"].dataType)
              .add("n_words", "long").add("n_removed", "long").add("text", "string"))
    return joined.mapInArrow(cut, schema)
