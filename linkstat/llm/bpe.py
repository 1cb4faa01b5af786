"""Byte-pair encoding and decoding with a given byte-level vocabulary.

The encoder does not replay merges.  An Aho-Corasick automaton finds every
vocabulary entry in a word; the longest one is taken at each place, unless
byte-pair merging would not leave it next to the token before it, and a
place from which no token fits is given up for good.  A token sequence whose
neighbours are all compatible is exactly the one that merging yields, so the
result is exact and the time grows with the length of the text.  Decoding
copies slices of one byte string that holds all tokens, by an offset table.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.llm.tables import text_slices

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words that a Python worker remembers, in each of two halves, and half of the token pairs.
MEMORY = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file, reversed.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token bytes by id, merge ranks, and special tokens by their text."""

    tokens: list[bytes]
    ranks: dict[tuple[int, int], tuple[int, int]]  # pair of ids -> rank, merged id
    special: dict[str, int]
    name: str = ""
    reachable: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a tokenizer file (JSON, byte-level BPE) from any path that Spark can read.

        Special tokens keep their ids; a token that merging never yields
        for its own bytes stays decodable but is not used for encoding.
        """
        if "://" in path:
            text = spark.read.text(path, wholetext=True).first()[0]
        else:
            with open(path, encoding="utf-8") as file:
                text = file.read()
        content = json.loads(text)
        letters = byte_letters()
        ids = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        ranks = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        made = cls(tokens, ranks, special, hashlib.sha256(text.encode()).hexdigest())
        usable = (i for token, i in ids.items() if token not in special)
        made.reachable = [i for i in usable if made.merge(tokens[i]) == [i]]
        return made

    def merge(self, data: bytes) -> list[int]:
        """Token ids by replaying merges, lowest rank and leftmost first; for short strings."""
        if not hasattr(self, "_single"):
            self._single = {t[0]: i for i, t in reversed([*enumerate(self.tokens)]) if len(t) == 1}
        ids = [self._single[b] for b in data]
        none = (len(self.ranks), -1)
        while len(ids) > 1:
            best, at = min((self.ranks.get(p, none), i) for i, p in enumerate(zip(ids, ids[1:])))
            if best == none:
                break
            ids[at:at + 2] = [best[1]]
        return ids


class Encoder(dict):
    """Remembers the token ids, packed as 32-bit integers, of each word."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.vocabulary = vocabulary
        self.compatible: dict[int, bool] = {}
        self.ids = {vocabulary.tokens[i].decode("latin-1"): i for i in vocabulary.reachable}
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging keeps the two tokens apart and whole."""
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= 2 * MEMORY:
                self.compatible.clear()
            tokens = self.vocabulary.tokens
            known = self.vocabulary.merge(tokens[left] + tokens[right]) == [left, right]
            self.compatible[pair] = known
        return known

    def word(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode().decode("latin-1")
        at, taken, dead = 0, [], set()
        tried: dict[int, int] = {}  # length of the token last tried at each place
        while at < len(data):
            size = tried.get(at)
            if size is None:
                _, (size, token) = next(self.automaton.iter_long(data[at:at + self.longest]))
            else:
                token = None
                while token is None and size > 1:
                    size -= 1
                    token = self.ids.get(data[at:at + size])
                if token is None:
                    dead.add(at)
                    at -= taken.pop()[0]
                    continue
            tried[at] = size
            if at + size not in dead and (not taken or self.fits(taken[-1][1], token)):
                taken.append((size, token))
                at += size
        return [token for _, token in taken]

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or np.array(self.word(word), np.int32).tobytes()
        if len(word) < 100:
            if len(self) >= MEMORY:  # words in use come back from the older half
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = self.special.split(text) if self.special else [text]
        packed = []
        for i, part in enumerate(parts):
            if i % 2:
                packed.append(np.int32(self.vocabulary.special[part]).tobytes())
            else:
                packed.extend(map(self.__getitem__, WORDS.findall(part)))
        return np.frombuffer(b"".join(packed), np.int32)


_ENCODERS: dict[str, Encoder] = {}


def _encode_batches(vocabulary: Broadcast):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = vocabulary.value.name
        encoder = _ENCODERS.get(name) or _ENCODERS.setdefault(name, Encoder(vocabulary.value))
        for batch in text_slices(batches, 4_000_000):
            ids = [encoder.encode(t.as_py() or "") for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "ids"])
    return encoded


def _decode_batches(table: Broadcast):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = table.value
        data = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        for batch in text_slices(batches, 4_000_000):
            texts = []
            for row in batch.column("ids"):
                ids = (np.zeros(0, np.int32) if row.values is None
                       else row.values.to_numpy(zero_copy_only=False))
                size = lengths[ids]
                ends = np.cumsum(size)
                total = int(ends[-1]) if len(ids) else 0
                source = np.arange(total) + np.repeat(offsets[ids] - ends + size, size)
                texts.append(data[source].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])
    return decoded


def _offset_table(vocabulary: Vocabulary) -> tuple[bytes, np.ndarray]:
    """All tokens in one byte string, and where each begins."""
    return b"".join(vocabulary.tokens), np.cumsum([0, *map(len, vocabulary.tokens)])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"


def encode(docs: DataFrame, id_col: str, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """``id`` and ``ids``, the token ids of the whole text, of every row of ``docs``.

    Special tokens are recognised where their text occurs; none is added.
    A null or empty text has no tokens.  Repeated rows stay; an empty table
    gives no rows; further columns are ignored.
    """
    rows, schema = _texts(docs, id_col, text_col)
    return rows.mapInArrow(_encode_batches(rows.sparkSession.sparkContext.broadcast(vocabulary)), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of the token ids ``ids``, to every row of ``encoded``.

    Bytes that are no valid UTF-8 become replacement characters.  Null ids
    give an empty text; a token id outside the vocabulary is an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(_offset_table(vocabulary))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode_batches(table), f"{schema}, decoded string")


def round_trip(docs: DataFrame, id_col: str, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and then ``decode``, in one pass through the same Python workers."""
    rows, schema = _texts(docs, id_col, text_col)
    context = rows.sparkSession.sparkContext
    encoded = _encode_batches(context.broadcast(vocabulary))
    decoded = _decode_batches(context.broadcast(_offset_table(vocabulary)))
    return rows.mapInArrow(lambda batches: decoded(encoded(batches)), f"{schema}, decoded string")
