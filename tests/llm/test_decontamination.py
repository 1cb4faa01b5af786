"""Item passages are found exactly where a plain search finds them."""

from __future__ import annotations

import hashlib
import random
import re

from linkstat.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, length):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - length, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + length]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            for n in sizes:
                if len(words) >= i + n and (own := windows.get(tuple(words[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= own
        out.append((doc, len(words), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


def test_made_up_texts(spark):
    rng = random.Random(8)
    letters = [*"abcdefg", "É", "x1", "the"]
    items = [(i, " ".join(rng.choices(letters, k=rng.randint(0, 9)))) for i in range(40)]
    items += [(None, "a b c"), (90, None), (91, "--"), (92, "zz never seen"), (7, "a b")]
    docs = [(i, ", ".join(rng.choices(letters, k=rng.randint(0, 60))).upper()) for i in range(80)]
    docs += [(200, None), (201, ""), (None, "a b c"), (5, "a b c d"), (5, "a b c d"), (202, "a " * 30_000)]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS word", "2 AS id")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS window")
    out = decontamination.find_passages(d, "doc_id", "text", b, "item_id", "text", length=5)
    got = sorted(((r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in out.collect()), key=str)
    # The words of an item without an id count, but there is no id to list.
    assert got == [(i, n, h, tuple(x for x in found if x != "None"))
                   for i, n, h, found in plain_search(docs, items, 5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    search = decontamination.find_passages
    assert search(docs.limit(0), "doc_id", "text", items, "item_id", "text").count() == 0
    row = search(docs, "doc_id", "text", items.limit(0), "item_id", "text").first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])


def test_documents_equal_a_plain_search(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    want = [(i, n, h, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(),
             h > 0 and 20 * h >= n) for i, n, h, found in plain_search(docs, items, 13)]
    got = sorted((tuple(r) for r in jobs.find_benchmark_passages(spark, odd).collect()), key=str)
    assert got == want and any(r[-1] for r in got)
