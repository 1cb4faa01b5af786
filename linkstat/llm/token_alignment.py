"""Which tokens of two tokenizers belong together, in each text and over a corpus.

A byte-level vocabulary (A) and a sentence-piece model (B) encode the same
text, with one space before it.  Wherever a token of each ends at the same
byte, the text is cut into groups, and the two tokens that end there are
linked.  Links are counted over the corpus, so that each token of B has its
most frequent partners.

Both tokenizers report where tokens lie in the text.  A character that
several tokens share, or that B spells in bytes, has no such place within;
there the tokens' own bytes tell where they end.  Neither tokenizer joins
text across a single space between two words, so each word is aligned once
and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkstat.llm.bpe import byte_letters
from linkstat.llm.shared_arrays import MappedArrays, new_folder, save
from linkstat.llm.tables import text_slices
from linkstat.llm.word_memory import WordMemory

#: Words that a Python worker remembers, and as many older ones.
MEMORY = 300_000
#: Links that are counted at once.
LINKS_AT_ONCE = 4_000_000
#: Parts of the table of linked pairs, which the two vocabularies bound.
SHARDS = 64
#: A space between two words, at which a text can be cut.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how B writes a space


class Word(NamedTuple):
    """The aligned tokens of one word; ``links`` packs the linked pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns words with both tokenizers."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        self.bytes_a = {i: bytes(letters[c] for c in token) for token, i in self.a.get_vocab(False).items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.byte_pieces = {i for i in range(len(names)) if self.b.is_byte(i)}
        self.bytes_b = [bytes([int(name[3:5], 16)]) if i in self.byte_pieces
                        else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.size_a = max(self.bytes_a) + 1
        self.kind, self.code = ("<u4", "I") if self.size_a * len(names) <= 1 << 32 else ("<u8", "Q")
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names)
        self.memory = WordMemory(self._align_words, MEMORY)

    def _ends_a(self, word: str, ids: list[int], spans: list[tuple[int, int]]) -> list[int]:
        """Where each token of A ends, in bytes, in a word with longer characters."""
        at = [0, *accumulate(len(c.encode()) for c in word)]
        starts = [start for start, _ in spans[1:]] + [len(word)]
        ends, last = [], 0
        for i, (_, end), start in zip(ids, spans, starts):
            last = last + len(self.bytes_a[i]) if start < end else at[end]  # shares a character, or not
            ends.append(last)
        return ends

    def _ends_b(self, pieces: Any) -> tuple[list[int], list[int]]:
        """Tokens of B and where each ends, in bytes; its spans do not count the space before the text."""
        ids, ends, last = [], [], 0
        for piece in pieces:
            i = piece.id
            last = last + 1 if i in self.byte_pieces else piece.end + 1
            ids.append(i)
            ends.append(last)
        return ids, ends

    def _align_words(self, words: list[str]) -> Iterator[Word | None]:
        """Every word, which begins with a space, aligned; None if a tokenizer changes its bytes."""
        encodings = self.a.encode_batch(words, add_special_tokens=False)
        protos = self.b.encode([word[1:] for word in words], return_type="proto", num_threads=1)
        for word, encoding, proto in zip(words, encodings, protos):
            a = encoding.ids
            b, ends_b = self._ends_b(proto.pieces)
            data = word.encode()
            if (b"".join([self.bytes_a[i] for i in a]) != data
                    or b"".join([self.bytes_b[i] for i in b]) != data):
                yield None
                continue
            ends_a = ([end for _, end in encoding.offsets] if len(data) == len(word)
                      else self._ends_a(word, a, encoding.offsets))
            groups, links = [], []
            from_a = from_b = at_b = 0
            for at_a, end in enumerate(ends_a):
                while ends_b[at_b] < end:
                    at_b += 1
                if ends_b[at_b] == end:
                    links.append(b[at_b] * self.size_a + a[at_a])
                    if from_a == at_a and from_b == at_b:
                        groups.append(f"{a[at_a]}|{b[at_b]}")
                    else:
                        both = a[from_a:at_a + 1], b[from_b:at_b + 1]
                        groups.append("|".join([",".join(map(str, ids)) for ids in both]))
                    from_a, from_b = at_a + 1, at_b + 1
            yield Word(len(a), len(b), len(groups), ";".join(groups), array(self.code, links).tobytes())

    def align(self, texts: list[str | None]) -> Iterator[Word]:
        """Every text aligned as if it were one word; without tokens if a tokenizer changes its bytes."""
        words = [(WORD_START.split(f" {t}") if self.by_word else [f" {t}"]) if t else [] for t in texts]
        self.memory.learn(words)
        for text in words:
            found = [*map(self.memory.__getitem__, text)]
            if not found or None in found:
                yield Word(0, 0, 0, "", b"")
            else:
                a, b, n, groups, links = zip(*found)
                yield Word(sum(a), sum(b), sum(n), ";".join(groups), b"".join(links))


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return Aligner(byte_level, pieces)


def _align_batches(files: Broadcast):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in text_slices(batches, 2_000_000):
            columns = [*zip(*aligner.align(batch.column("text").to_pylist()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns)], names=["id", *Word._fields])
    return aligned


def align(docs: DataFrame, id_col: str, text_col: str, byte_level: str, pieces: str) -> DataFrame:
    """``id``, the numbers of tokens ``n_a`` and ``n_b`` and of groups, ``groups`` and ``links`` of every row.

    ``byte_level`` and ``pieces`` are the paths of a byte-level vocabulary
    and a sentence-piece model.  ``groups`` lists the token ids of each
    group, ``a1,a2|b1;a3|b2``, and ``links`` holds linked pairs for
    ``count_links``.  A null or empty text, and one that a tokenizer does
    not give back byte for byte, has no tokens.  Repeated rows stay; an
    empty table gives no rows; further columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    with open(byte_level, encoding="utf-8") as definition, open(pieces, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))
    return rows.mapInArrow(
        _align_batches(files), f"id {rows.schema['id'].dataType.simpleString()}, "
                               "n_a long, n_b long, n_groups long, groups string, links binary")


@dataclass
class LinkCounts:
    """How often each pair is linked in a corpus: sorted arrays in ``folder``, by the token of B."""

    folder: str
    kind: str
    size_a: int

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether no other pair of its B token has more."""
        arrays = MappedArrays(self.folder)
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        shards = pairs // self.size_a % SHARDS
        for shard in np.unique(shards):
            at = np.flatnonzero(shards == shard)
            place = np.searchsorted(arrays[f"pairs-{shard}"], pairs[at])
            counts[at] = arrays[f"counts-{shard}"][place]
            best[at] = arrays[f"best-{shard}"][place]
        return counts, best


def _count_batches(kind: str):
    """Counts of the linked pairs of many texts at once."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0

        def counts() -> pa.RecordBatch:
            pairs, times = np.unique(np.frombuffer(b"".join(held), kind), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(pairs.astype(np.int64)), pa.array(times)], names=["pair", "times"])

        for batch in text_slices(batches):
            held += [links for links in batch.column("links").to_pylist() if links]
            size += batch.nbytes
            if size >= LINKS_AT_ONCE * np.dtype(kind).itemsize:
                yield counts()
                held, size = [], 0
        if held:
            yield counts()
    return counted


def _write_counts(folder: str, kind: str, size_a: int):
    """Write the pairs of each shard, which come in order, with their counts."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [*batches]
        if not held:
            return
        table = pa.Table.from_batches(held)
        shards = table["shard"].to_numpy()
        for shard in np.unique(shards):
            rows = slice(*np.searchsorted(shards, [shard, shard + 1]))
            pairs, times = (table[c].to_numpy()[rows] for c in ("pair", "times"))
            starts = np.flatnonzero(np.diff(pairs // size_a, prepend=-1))
            most = np.repeat(np.maximum.reduceat(times, starts), np.diff([*starts, len(pairs)]))
            save(folder, f"pairs-{shard}", pairs.astype(kind))
            save(folder, f"counts-{shard}", times)
            save(folder, f"best-{shard}", times == most)
            yield pa.RecordBatch.from_arrays([pa.array([len(pairs)])], names=["pairs"])
    return written


def count_links(aligned: DataFrame, byte_level: str, pieces: str) -> LinkCounts:
    """Count the linked pairs of all rows of ``align``, best a written table."""
    with open(byte_level, encoding="utf-8") as definition, open(pieces, "rb") as model:
        aligner = Aligner(definition.read(), model.read())
    folder = new_folder(aligned.sparkSession, "link-counts")
    pairs = aligned.select("links").mapInArrow(_count_batches(aligner.kind), "pair long, times long")
    shard = (F.floor(F.col("pair") / aligner.size_a) % SHARDS).alias("shard")
    summed = pairs.groupBy("pair").agg(F.sum("times").alias("times")).select(shard, "pair", "times")
    summed.repartition(SHARDS, "shard").sortWithinPartitions("shard", "pair").mapInArrow(
        _write_counts(folder, aligner.kind, aligner.size_a), "pairs long").agg(F.sum("pairs")).collect()
    return LinkCounts(folder, aligner.kind, aligner.size_a)


def rate_links(aligned: DataFrame, counts: LinkCounts) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to rows of ``align``, in place of ``links``.

    ``n_best`` counts links that are the most frequent of their B token, ties
    included, and ``count_sum`` adds up how often each link occurs.
    """
    columns = [c for c in aligned.columns if c != "links"]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            links = [links or b"" for links in batch.column("links").to_pylist()]
            pairs, at = np.unique(np.frombuffer(b"".join(links), counts.kind), return_inverse=True)
            number = np.array([len(x) // np.dtype(counts.kind).itemsize for x in links])
            ends = np.cumsum(number)
            times, best = (np.concatenate(([0], np.cumsum(x[at], dtype=np.int64))) for x in counts.find(pairs))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(number),
                 *(pa.array(total[ends] - total[ends - number]) for total in (best, times))],
                names=[*columns, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in columns)
    return aligned.mapInArrow(rated, f"{schema}, n_links long, n_best long, count_sum long")
