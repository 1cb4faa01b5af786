"""Finding documents that hold passages of benchmark items.

A window of an item's words is held by a document only if each of its words
is, so one word per window is enough to find candidates.  The words are
ordered by how often the corpus has them, and the rarest of each window --
the prefix that suffices for whole containment -- is joined with the corpus.
Where it occurs, the item is laid over the document at that place.  Places
where the next word differs or no window fits into the document are
dropped, and the others are verified window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstat.llm.tables import small
from linkstat.llm.words import lower_ascii, split_words

#: ASCII characters other than digits and letters end a word.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _cut(text: str) -> Column:
    return split_words(lower_ascii(F.col(f"`{text}`")), SEPARATORS)


def window_anchors(items: DataFrame, frequency: DataFrame, length: int) -> DataFrame:
    """The places in each item that stand for its windows.

    ``items`` has ``words`` and ``ids``; ``frequency`` has the ``count`` of
    every ``word`` that the corpus has.  Returns ``word``, the word after it,
    its place ``at_item``, and the first and last window that it stands for.
    The last word of a window is not chosen unless it is the only one, so
    the word after an anchor belongs to the window too.
    """
    size = F.least(F.size("words"), F.lit(length))
    windows = items.select("ids", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size))
                           .alias("window"))
    places = windows.select("*", F.explode(F.expr(
        f"sequence(window, window + least(size(words), {length}) - 1)")).alias("at_item"))
    counted = (places.withColumn("word", F.get("words", F.col("at_item")))
               .join(frequency, "word", "left").withColumn("count", F.coalesce("count", F.lit(0))))
    last = (size > 1) & (F.col("at_item") == F.col("window") + size - 1)
    # A window with a word that the corpus lacks occurs nowhere.
    rarest = (counted.groupBy("words", "ids", "window")
              .agg(F.min("count").alias("least"),
                   F.min(F.when(~last, F.struct("count", "at_item")))["at_item"].alias("at_item"))
              .where("least > 0"))
    return (rarest.groupBy("words", "ids", "at_item")
            .agg(F.min("window").alias("first_window"), F.max("window").alias("last_window"))
            .select("*", F.get("words", F.col("at_item")).alias("word"),
                    F.get("words", F.col("at_item") + 1).alias("next_word")))


def find_passages(docs: DataFrame, id_col: str, text_col: str, items: DataFrame,
                  item_id_col: str, item_text_col: str, length: int = 13) -> DataFrame:
    """``id``, ``n_words``, ``n_hit`` and ``items`` of every row of ``docs``.

    ``n_hit`` counts the words inside occurrences of the items' windows of
    ``length`` words; an item of fewer words is one window.  ``items`` holds
    the ids, as sorted strings, of the items with such windows (an item with
    a null id has none to list).  Letters A-Z count as lower case.  A null or
    empty text has no words.  Repeated rows stay; empty tables give no rows
    or no hits; further columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text_hash"),
                       _cut(text_col).alias("words"))
    wanted = (items.select(F.col(f"`{item_id_col}`").cast("string").alias("item"),
                           _cut(item_text_col).alias("words"))
              .where("size(words) > 0").groupBy("words").agg(F.collect_set("item").alias("ids"))
              .checkpoint())
    item_words = wanted.select(F.explode("words").alias("word")).distinct().checkpoint()
    frequency = (rows.select(F.explode("words").alias("word")).join(small(item_words), "word")
                 .groupBy("word").count())
    anchors = window_anchors(wanted, frequency, length).checkpoint()

    # Candidates go by text, so that copies of a text share them.
    pairs = F.arrays_zip("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))
    laid = F.col("at") - F.col("at_item")
    size = F.least(F.size("item_words"), F.lit(length))
    candidates = (
        rows.select("text_hash", F.size("words").alias("n_words"), F.posexplode(pairs).alias("at", "pair"))
        .select("text_hash", "n_words", "at", F.col("pair.words").alias("word"), F.col("pair.next").alias("next"))
        .join(small(anchors.withColumnRenamed("words", "item_words")), "word")
        .where(F.col("next_word").isNull() | (F.col("next") == F.col("next_word")))
        .where((laid + F.col("last_window") >= 0) & (laid + F.col("first_window") + size <= F.col("n_words")))
        .groupBy("text_hash")
        .agg(F.collect_set(F.struct(laid.alias("start"), F.col("item_words").alias("words"), "ids"))
             .alias("candidates")).checkpoint())

    def windows_held(c: Column) -> Column:
        """First words, in the document, of the item's windows that it holds at this place."""
        size = F.least(F.size(c["words"]), F.lit(length))
        first = F.greatest(F.lit(0), -c["start"])
        last = F.least(F.size(c["words"]), F.size("words") - c["start"]) - size
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        held = F.filter(starts, lambda k: F.slice("words", c["start"] + k + 1, size)
                        == F.slice(c["words"], k + 1, size))
        return F.struct(F.flatten(F.transform(held, lambda k: F.sequence(
            c["start"] + k, c["start"] + k + size - 1))).alias("hit"), c["ids"].alias("ids"))

    weight = F.aggregate("candidates", F.lit(0), lambda n, c: n + F.size(c["words"]))
    found = (rows.join(small(candidates, weight), "text_hash", "left")
             .select("id", F.size("words").cast("long").alias("n_words"),
                     F.when(F.col("candidates").isNotNull(), F.filter(
                         F.transform("candidates", windows_held), lambda h: F.size(h["hit"]) > 0))
                     .alias("held")))
    hit = F.size(F.array_distinct(F.flatten("held.hit")))
    return found.select("id", "n_words", F.coalesce(F.when(F.col("held").isNotNull(), hit), F.lit(0))
                        .cast("long").alias("n_hit"),
                        F.coalesce(F.array_sort(F.array_distinct(F.flatten("held.ids"))),
                                   F.array().cast("array<string>")).alias("items"))


def is_contaminated(share_of_words: int = 20) -> Column:
    """Whether at least one in ``share_of_words`` words lies inside item passages."""
    return (F.col("n_hit") > 0) & (share_of_words * F.col("n_hit") >= F.col("n_words"))
