"""Rejecting unfit documents by a cascade of rules.

A document goes at the first rule that it breaks, and later rules are not
computed for it.  Which rules come first is decided on a sample of the
documents: those that reject most per second of work.  The order changes
the cost only; a document is kept if it breaks no rule.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstat.llm.words import bind, split_words
from linkstat.sources.sinks import materialize

SPACES = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
#: Scripts that put no spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in (
    "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan Yi Javanese Balinese "
    "Tai_Le New_Tai_Lue Tai_Tham").split())
#: Documents on which the rules are timed, in expectation.
SAMPLE_ROWS = 5_000


def words(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return split_words(text, SPACES)


def word_chars(text: Column) -> Column:
    """Code points in the words of a text."""
    return F.length(F.array_join(words(text), "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Symbols that prose rarely has."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[{SYMBOLS}]")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    The windows are sorted with their positions, so that equal ones stand
    side by side and the time grows with n log n for any text.
    """
    def windows(w):
        return F.transform(F.slice(w, 3, F.greatest(F.size(w), F.lit(1))),
                           lambda x, i: F.struct(w[i].alias("a"), w[i + 1].alias("b"),
                                                 x.alias("c"), i.alias("at")))

    def pair(x, y):
        same = (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])
        both = F.flatten(F.transform(F.array(x["at"], y["at"]), lambda i: F.array(i, i + 1, i + 2)))
        return F.when(same, both)

    def covered(s):
        following = F.slice(s, 2, F.greatest(F.size(s), F.lit(1)))
        return F.size(F.array_distinct(F.flatten(F.array_compact(F.zip_with(s, following, pair)))))

    return bind(F.sort_array(bind(words(text), windows)), covered).cast("long")


def default_rules(text: Column) -> dict[str, Column]:
    """Conditions, by name, that each reject a text; every text satisfies or breaks each."""
    n_words = F.size(words(text))
    chars = word_chars(text)
    # Many scripts write vowels as marks on other letters.
    letters = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", ""))
    capitals = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"\P{Lu}+", ""))
    unspaced = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), rf"[\P{{L}}[^{UNSPACED}]]+", ""))
    lines = F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
    return {
        "few_words": n_words < 50,
        "repeated_words": 100 * repeated_words(text) > 50 * n_words,
        "repeated_lines": 2 * repeated_lines(text) > lines,
        "many_symbols": 10 * symbol_count(text) > n_words,
        "word_length": (chars < 2 * n_words) | (chars > 20 * n_words) & (2 * unspaced <= letters),
        "few_letters": 2 * letters < chars,
        "mostly_capitals": 2 * capitals > letters,
    }


def order_rules(docs: DataFrame, rules: dict[str, Column],
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected documents per second, measured on a sample of ``docs``."""
    total = docs.count()
    sample = materialize(docs.sample(min(1.0, sample_rows / max(total, 1)), seed=1), "rule-sample")

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    fixed = timed(F.lit(False))[0]
    rates = {}
    for name, condition in rules.items():
        seconds, rejected = timed(condition)
        rates[name] = rejected / max(seconds - fixed, 0.001)
    return sorted(rules, key=lambda name: -rates[name])


def apply_rules(docs: DataFrame, text_col: str, rules: dict[str, Column] | None = None,
                order: list[str] | None = None) -> DataFrame:
    """Add ``rejected_by``, the first rule that each document breaks; null if it is kept.

    ``rules`` are conditions on ``docs`` (by default those of
    ``default_rules``); one that is null for a row does not reject it.
    ``order`` is measured if not given.  A null or empty text has no words
    and goes as too short.  All rows and columns stay; a column
    ``rejected_by`` is replaced.  An empty table gives no rows.
    """
    if rules is None:
        rules = default_rules(F.col(f"`{text_col}`"))
    if order is None:
        order = order_rules(docs, rules)
    first = F.lit(None).cast("string")
    for name in reversed(order):
        first = F.when(rules[name], F.lit(name)).otherwise(first)
    return docs.withColumn("rejected_by", first)
