"""Language of a text from known words, and from letter groups for unknown ones.

A known word counts by its log frequency in each language.  An unknown word
falls back to its character n-grams, from the longest down: the first length
of which any n-gram is known decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstat.llm.tables import text_slices
from linkstat.llm.words import bind
from linkstat.sources.sinks import materialize

#: Rows per language that are learned from; more add little.
ROWS_PER_LANGUAGE = 5_000
#: Longest character n-gram of an unknown word.
MAX_GRAM = 4
#: Result where a text has no letter.
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}+")
_UNSEEN = 0.1  # count added to every word and n-gram


@dataclass
class Frequencies:
    """Log frequencies of words or n-grams: the row of each, with one column per language."""

    rows: dict[str, int]
    values: np.ndarray


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of n-grams."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies

    def unknown_word(self, word: str) -> np.ndarray:
        """Mean log frequencies of the longest known n-grams; zeros if none is known."""
        marked = f" {word} "
        for size in range(MAX_GRAM, 0, -1):
            known = [g for i in range(len(marked) - size + 1)
                     if (g := self.grams.rows.get(marked[i:i + size])) is not None]
            if known:
                return self.grams.values[known].mean(axis=0)
        return np.zeros(len(self.languages))


def log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Smoothed log frequencies of counts with one row per word and one column per language.

    A word that a language does not have is as likely there as in the
    language with the most text.  With a share of its own total instead, a
    language with little text would win every text by the words it lacks.
    """
    if not counts.size:
        return counts.astype(np.float32)
    totals = counts.sum(axis=0) + _UNSEEN * len(counts)
    return np.log(counts / totals + _UNSEEN / totals.max()).astype(np.float32)


def _frequencies(counted: DataFrame, languages: list[str]) -> Frequencies:
    """Log frequencies from rows of ``name``, ``lang`` and ``count``."""
    table = counted.select("name", "lang", "count").toArrow()
    rows: dict[str, int] = {}
    at = [rows.setdefault(name, len(rows)) for name in table["name"].to_pylist()]
    column = {k: i for i, k in enumerate(languages)}
    counts = np.zeros((len(rows), len(languages)))
    counts[at, [column[k] for k in table["lang"].to_pylist()]] = table["count"].to_numpy()
    return Frequencies(rows, log_frequencies(counts))


def _grams(word: Column) -> Column:
    """Character n-grams of a word between spaces, of every length up to ``MAX_GRAM``."""
    def of_size(chars: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(chars) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.array_join(F.slice(chars, i, size), ""))

    marked = F.split(F.concat(F.lit(" "), word, F.lit(" ")), "")
    return bind(marked, lambda chars: F.flatten(F.array(*[
        F.when(F.size(chars) >= n, of_size(chars, n)).otherwise(F.array().cast("array<string>"))
        for n in range(1, MAX_GRAM + 1)])))


def fit(labelled: DataFrame, text_col: str, lang_col: str,
        rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``rows_per_language`` rows of each language.

    Rows without a text or a language are left out.  Every word of the
    others counts, however rare.  Words and n-grams are counted in Spark;
    the model holds one row for each distinct one.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"),
                           F.col(f"`{lang_col}`").alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not sizes:
        nothing = Frequencies({}, np.zeros((0, 0), np.float32))
        return LanguageModel([], nothing, nothing)
    shares = {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    kept = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = kept.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("name"))
    counted = materialize(words.where("name != ''").groupBy("name", "lang").count(), "language-words")
    grams = (counted.select("lang", "count", F.explode(_grams(F.col("name"))).alias("name"))
             .where("name != ' '").groupBy("name", "lang").agg(F.sum("count").alias("count")))
    return LanguageModel(languages, _frequencies(counted, languages), _frequencies(grams, languages))


class _Rows(dict):
    """Row number, in a matrix of log frequencies, of every word met so far."""

    def __init__(self, model: LanguageModel, room: int = 300_000):
        super().__init__(model.words.rows)
        self.model, self.known = model, len(self)
        self.values = np.zeros((self.known + room, len(model.languages)), np.float32)
        self.values[:self.known] = model.words.values

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        self.values[at] = self.model.unknown_word(word)
        return at

    def total(self, words: list[str]) -> np.ndarray:
        total = np.zeros(self.values.shape[1])
        for i in range(0, len(words), 10_000):
            if len(self) + 10_000 > len(self.values):  # no room for only new words: forget
                for word in [*self][self.known:]:
                    del self[word]
            part = words[i:i + 10_000]
            at = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.values[at].sum(axis=0, dtype=np.float64)
        return total


def identify(docs: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """``id``, ``lang`` and ``score`` (the language's posterior, 0 to 1) of every row.

    The whole text counts, and nothing but the text.  A null text or one
    without a letter is ``und`` with score 0, as is every text if the model
    knows no language.  Equal evidence goes to the first language by name.
    Repeated rows stay; an empty table gives no rows; further columns are
    ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = _Rows(model)
        for batch in text_slices(batches, 4_000_000):
            langs, scores = [], []
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                if not words or not model.languages:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = seen.total(words)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "lang", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identified, f"id {kind}, lang string, score double")
