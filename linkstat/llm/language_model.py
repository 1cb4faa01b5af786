"""Interpolated modified Kneser-Ney model of word n-grams, counted over a corpus.

A first pass counts words, by their 64-bit hashes, and numbers them.  A second
one counts n-grams of these numbers.  They are dealt over shards by a hash of
all their words, so that a frequent word or context is spread.  Each shard
merges its counts and passes on, summed up, what it knows of the n-grams one
word shorter, which the next exchange merges in the same way, down to single
words.  All levels are sorted arrays of hashes in the shared folder.  Scoring
tasks map these files into memory and look up sorted queries, so the model is
never loaded as a whole and its pages are shared by all workers of a machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.llm.shared_arrays import MappedArrays, new_folder, save
from linkstat.llm.tables import text_slices
from linkstat.sources.sinks import materialize

#: Hash of the end of a text, which counts as a token.
END = np.uint64(2)
#: Numbers of what precedes a text and of a word that the training texts lack; others follow.
START, UNKNOWN, FIRST = np.arange(3, dtype=np.uint64)
#: Tokens that a task counts before it sends the counts on.
TOKENS_AT_ONCE = 2_000_000
#: N-grams of a shard that are taken apart into shorter ones at once.
NGRAMS_AT_ONCE = 500_000
#: Bytes of text for each shard of the model.
SHARD_BYTES = 16_000_000
#: Columns of counts: of the n-gram itself, of n-grams that it is the context
#: of, and how many different ones of these occur once, twice and more often.
COUNTS = 5


def hash_tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case, and of its end."""
    words = (text or "").encode().lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    return hashes


def _joined(texts: list[np.ndarray], order: int) -> np.ndarray:
    """The word numbers of all texts, with enough starts before each to fill its first n-gram."""
    before = np.full(order - 1, START)
    return np.concatenate([part for text in texts for part in (before, text)])


def _windows(words: np.ndarray, size: int) -> list[np.ndarray]:
    """All n-grams of ``size`` consecutive words, as one column per word."""
    return [words[i:len(words) - size + 1 + i] for i in range(size)]


def _keys(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each n-gram of word numbers."""
    key = np.uint64(0)
    for word in words:
        key = (key ^ (key >> np.uint64(32)) ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return key


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each hash; shards are ranges of hashes in ascending order."""
    return ((hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)).astype(np.int64)


def _merged(key: np.ndarray, words: list[np.ndarray],
            counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Distinct keys in ascending order with their ``words`` and summed ``counts``."""
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    sums = [np.add.reduceat(c[order], starts) if len(starts) else c for c in counts]
    return key[starts], [w[order[starts]] for w in words], sums


def _pack(column: np.ndarray) -> bytes:
    """Compressed bytes of 64-bit numbers, the lowest of each first, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(column.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(packed), "zstd") as stream:
        planes = np.frombuffer(stream.read(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _rows(shard_of: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row of packed columns per shard; ``shard_of`` ascends.

    The first column is sorted and holds differences, which take little room.
    """
    cuts = np.flatnonzero(np.diff(shard_of)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(shard_of)]):
        if stop > start:
            order = start + np.argsort(columns[0][start:stop])
            steps = np.diff(columns[0][order], prepend=np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(shard_of[start])]), pa.array([None], pa.list_(pa.int64())),
                 pa.array([[_pack(steps), *(_pack(c[order]) for c in columns[1:])]], pa.list_(pa.binary()))],
                names=["shard", "sums", "columns"])


def _sums(shard: int, level: int, count: np.ndarray) -> pa.RecordBatch:
    """A row that says how many counts a shard has, their sum, and how many are 1 to 4 and above 2."""
    sums = [level, len(count), count.sum(), *((count == i).sum() for i in range(1, 5)), (count > 2).sum()]
    return pa.RecordBatch.from_arrays(
        [pa.array([shard]), pa.array([[int(x) for x in sums]], pa.list_(pa.int64())),
         pa.array([None], pa.list_(pa.binary()))], names=["shard", "sums", "columns"])


_PACKED = "shard long, sums array<long>, columns array<binary>"


def _count(counted):
    """Apply ``counted`` to the hashed texts of a task, many at once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in text_slices(batches):
            for text in batch.column("text"):
                texts.append(hash_tokens(text.as_py()))
                held += len(texts[-1])
                if held >= TOKENS_AT_ONCE:
                    yield from counted(texts)
                    texts, held = [], 0
        if held:
            yield from counted(texts)
    return count


def _count_words(shards: int):
    def counted(texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        word, count = np.unique(np.concatenate(texts), return_counts=True)
        yield from _rows(_shard(word, shards), [word, count])
    return _count(counted)


def _deal(shards: int, words: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams with their summed counts, packed by shard."""
    key, words, counts = _merged(_keys(words), words, counts)
    return _rows(_shard(key, shards), [*words, *counts])


def _count_ngrams(vocabulary: Vocabulary, order: int):
    def counted(texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = _windows(_joined(vocabulary.look_up(texts)[0], order), order)
        words = [w[words[-1] != START] for w in words]
        return _deal(vocabulary.shards, words, [np.ones(len(words[0]), np.int64)])
    return _count(counted)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each shard, from batches sorted by shard."""
    shard, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                if rows:
                    yield shard, rows
                shard, rows = row["shard"], []
            rows.append(row)
    if rows:
        yield shard, rows


def _columns(rows: list[dict], width: int) -> list[np.ndarray]:
    """The ``width`` columns of all rows that have them."""
    parts = [[np.cumsum(_unpack(r["columns"][0]), dtype=np.uint64), *map(_unpack, r["columns"][1:])]
             for r in rows if r["columns"]]
    return [np.concatenate([np.zeros(0, np.uint64), *(p[i] for p in parts)]) for i in range(width)]


def _merge_words(folder: str, shards: int):
    """Write each shard's words, their counts and their numbers.

    Frequent words get low numbers, which take less room in transit.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            word, count = _columns(rows, 2)
            word, _, (count,) = _merged(word, [], [count])
            save(folder, f"words-{shard}", word)
            save(folder, f"words-counts-{shard}", count)
            numbers = np.empty(len(word), np.uint64)
            numbers[np.argsort(-count.astype(np.int64), kind="stable")] = (
                FIRST + np.arange(len(word), dtype=np.uint64) * np.uint64(shards) + np.uint64(shard))
            save(folder, f"words-numbers-{shard}", numbers)
            yield _sums(shard, 0, count)
    return merged


def _usual(size: int, order: int) -> list[int]:
    """Counts of an n-gram that occurs once; the longest are not the context of others."""
    return [1] if size == order else [1, 1, 1, 0, 0]


def _merge_ngrams(folder: str, shards: int, size: int, order: int):
    """Write each shard's n-grams of ``size`` words and pass on what they say of shorter ones.

    The count of an n-gram below the highest order is the number of words
    that precede it.  Nothing precedes the start of a text, so n-grams from
    there keep their own count.  Most n-grams have the usual counts, and of
    these only the hashes are written; of the others, low counts take one byte.
    """
    usual = _usual(size, order)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            for row in rows:
                if row["sums"]:
                    yield pa.RecordBatch.from_pylist([row], pa.schema([
                        ("shard", pa.int64()), ("sums", pa.list_(pa.int64())), ("columns", pa.list_(pa.binary()))]))
            columns = _columns(rows, size + len(usual))
            key, words, counts = _merged(_keys(columns[:size]), columns[:size], columns[size:])
            del columns, rows  # as large as what was made of them
            same = np.all([c == u for c, u in zip(counts, usual)], axis=0)
            low = ~same & np.all([c < 256 for c in counts], axis=0)
            save(folder, f"{size}-usual-{shard}", key[same])
            for name, part, kind in ("low", low, np.uint8), ("high", ~same & ~low, np.float32):
                save(folder, f"{size}-{name}-{shard}", key[part])
                save(folder, f"{size}-{name}-counts-{shard}", np.stack([c[part] for c in counts], axis=1).astype(kind))
            own = counts[0] > 0  # else it is only a context
            words, count = [w[own] for w in words], counts[0][own].astype(np.int64)
            yield _sums(shard, size, count)
            del key, counts
            if size > 1:
                yield from _shorter(shards, words, count)
    return merged


def _shorter(shards: int, words: list[np.ndarray], count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What n-grams say of those one word shorter, which they begin and end with.

    The shorter ones are dealt into parts by their hash, so that equal ones
    are summed up although only one part is held at a time.
    """
    parts = np.uint64(len(count) // NGRAMS_AT_ONCE + 1)
    begin_in, end_in = _keys(words[:-1]) % parts, _keys(words[1:]) % parts
    for part in range(int(parts)):
        begins, ends = np.flatnonzero(begin_in == part), np.flatnonzero(end_in == part)
        n = count[begins]
        as_context = [np.zeros(len(n), np.int64), n, n == 1, n == 2, n > 2]
        as_ending = [np.where(words[1][ends] == START, count[ends], 1), *[np.zeros(len(ends), np.int64)] * (COUNTS - 1)]
        yield from _deal(shards, [np.concatenate((w[begins], v[ends])) for w, v in zip(words[:-1], words[1:])],
                         [np.concatenate(c).astype(np.int64) for c in zip(as_context, as_ending)])


def _discounts(times: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and at least 3 lose to unseen events, from how many are 1 to 4."""
    usual = np.array([0.0, 0.5, 1.0, 1.5])
    if (times < 1).any():
        return usual
    share = times[0] / (times[0] + 2 * times[1])
    found = np.array([0.0, *(i - (i + 1) * share * times[i] / times[i - 1] for i in (1, 2, 3))])
    return np.where((found > 0) | (usual == 0), found, usual)


def _by_shards(ordered: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards of ascending hashes, each with its part of them."""
    shard_of = _shard(ordered, shards)
    cuts = np.flatnonzero(np.diff(shard_of)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(ordered)]):
        if stop > start:
            yield int(shard_of[start]), slice(start, stop)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` hashes a sorted table has, and where."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    known = np.flatnonzero(table[at] == wanted)
    return known, at[known]


@dataclass
class Vocabulary:
    """The numbers and counts of the training words, in files by shard."""

    folder: str
    shards: int

    def look_up(self, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Word numbers of hashed texts, and the training counts of all their words."""
        files = MappedArrays(self.folder)
        distinct, back = np.unique(np.concatenate(texts), return_inverse=True)
        numbers, counts = np.full(len(distinct), UNKNOWN), np.zeros(len(distinct), np.int64)
        for shard, part in _by_shards(distinct, self.shards):
            known, at = _find(files[f"words-{shard}"], distinct[part])
            numbers[part][known] = files[f"words-numbers-{shard}"][at]
            counts[part][known] = files[f"words-counts-{shard}"][at]
        return np.split(numbers[back], np.cumsum([len(t) for t in texts])[:-1]), counts[back]


@dataclass
class NgramModel:
    """A fitted model: its folder and the few numbers that are not in files."""

    folder: str
    vocabulary: Vocabulary
    order: int
    tokens: int  # training tokens
    types: int  # different training tokens
    discounts: list[np.ndarray]  # for n-grams of one word, two words and so on
    total: int  # sum of the counts of one-word n-grams
    freed: float  # what these lose to unseen words

    def open(self) -> Lookup:
        return Lookup(self)


def fit(spark: SparkSession, docs: DataFrame, text_col: str, order: int = 3) -> NgramModel:
    """Count the n-grams of all texts of ``docs`` and write the model to the shared folder.

    ``order`` is the number of words in the longest n-grams, at least 2.  The
    folder must be mounted on every machine, as workers map its files.  A null
    or empty text has only its end.  An empty table gives a model that knows
    no word.
    """
    if order < 2:
        raise ValueError("the model needs n-grams of at least two words")
    folder = new_folder(spark, "language-model")
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1

    def exchanged(packed: DataFrame) -> DataFrame:
        return packed.repartition(shards, "shard").sortWithinPartitions("shard")

    # Every shard gets a row, so that it writes its files even if they are empty.
    every = spark.range(shards).selectExpr("id", "CAST(NULL AS array<long>)", "CAST(NULL AS array<binary>)")
    words = texts.mapInArrow(_count_words(shards), _PACKED).union(every)
    words = materialize(exchanged(words).mapInArrow(_merge_words(folder, shards), _PACKED), "language-model-words")
    types, tokens = words.agg(F.sum(F.col("sums")[1]), F.sum(F.col("sums")[2])).first()
    vocabulary = Vocabulary(folder, shards)

    packed = texts.mapInArrow(_count_ngrams(vocabulary, order), _PACKED).union(every)
    for size in range(order, 0, -1):
        packed = exchanged(packed).mapInArrow(_merge_ngrams(folder, shards, size, order), _PACKED)
    sums = np.zeros((order, 7), np.int64)
    for row in materialize(packed, "language-model-sums").toLocalIterator():
        sums[row.sums[0] - 1] += row.sums[1:]
    discounts = [_discounts(s[2:6]) for s in sums]
    return NgramModel(folder, vocabulary, order, tokens, types, discounts,
                      int(sums[0][1]), float(discounts[0][1:] @ sums[0][[2, 3, 6]]))


class Lookup:
    """Probabilities from the model's files, which are mapped into memory shard by shard."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.files = MappedArrays(model.folder)

    def find(self, words: list[np.ndarray]) -> np.ndarray:
        """Counts of n-grams, one column for each kind of count; zeros where the model has none."""
        wanted, size = _keys(words), len(words)
        usual = _usual(size, self.model.order)
        order = np.argsort(wanted)
        ordered = wanted[order]
        found = np.zeros((len(wanted), len(usual)), np.float32)
        for shard, part in _by_shards(ordered, self.model.vocabulary.shards):
            known, _ = _find(self.files[f"{size}-usual-{shard}"], ordered[part])
            found[part.start + known] = usual
            left = np.delete(np.arange(part.start, part.stop), known)
            for name in ("low", "high"):
                known, at = _find(self.files[f"{size}-{name}-{shard}"], ordered[left])
                found[left[known]] = self.files[f"{size}-{name}-counts-{shard}"][at]
                left = np.delete(left, known)
        back = np.empty_like(found)
        back[order] = found
        return back

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of every word of texts of word numbers after those before it."""
        model = self.model
        words = _joined(texts, model.order)
        at = np.flatnonzero(words != START)
        chance = np.full(len(at), 1 / (model.types + 1))
        total, freed = np.array(float(model.total)), model.freed
        for size, discounts in enumerate(model.discounts, 1):
            counts = self.find(_windows(words, size))
            count = counts[at - size + 1, 0].astype(np.float64)
            kept = count - discounts[np.minimum(count, 3).astype(np.int64)]
            chance = np.where(total > 0, (kept + freed * chance) / np.maximum(total, 1), chance)
            if size < model.order:  # what ends before a word is the context of the next longer n-gram
                context = counts[at - size, 1:].astype(np.float64)
                total, freed = context[:, 0], context[:, 1:] @ model.discounts[size][1:]
        return np.log10(chance)


def score(docs: DataFrame, id_col: str, text_col: str, model: NgramModel) -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``score`` is the log10 probability of the whole text with its end, so
    its perplexity is ``10 ** (-score / n_tokens)``.  ``base_score`` is that
    of single tokens with one added to each count, for comparison, and
    ``n_known`` counts tokens that the training texts have.  A null or empty
    text is one token, its end.  Repeated rows stay; an empty table gives no
    rows; further columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = model.open()
        for batch in text_slices(batches):
            tokens = [hash_tokens(t.as_py()) for t in batch.column("text")]
            sizes = np.array([len(t) for t in tokens])
            numbers, count = model.vocabulary.look_up(tokens)
            logs = lookup.score(numbers)
            base = np.log10((count + 1) / (model.tokens + model.types + 1))
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, logs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, (sizes, *sums))],
                names=["id", "n_tokens", "n_known", "base_score", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
