"""Languages are told apart on documents that the model has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkstat.llm import jobs, language_id


def test_held_out_accuracy(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    out = [r for r in jobs.identify_languages(spark, sf001).collect() if r.held_out]
    right = sum(r.lang_pred == langs[r.doc_id] for r in out)
    assert len(out) > 200 and right / len(out) > 0.97
    assert all(0 <= r.score <= 1 for r in out)


def test_unknown_words_fall_back_to_letter_groups(spark):
    rows = [("the thing that thinks", "en"), ("der dicke deich", "de"), (None, "de"), ("x", None)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    texts = [(1, "Thinking"), (2, "deicher"), (3, None), (4, ""), (5, "12 ½ --"), (6, "日本"),
             (None, "the"), (None, "the"), (7, "the " * 60_000)]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS lang", "0 AS id")
    out = {r.id: r for r in language_id.identify(df, "doc_id", "text", model).collect()}
    assert [out[i].lang for i in (1, 2, 3, 4, 5, None, 7)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert out[6].lang == "de" and out[6].score == 0.5


def test_language_with_little_text(spark):
    """Made-up words: 120,000 that English has twice each, and 40 that another language has once."""
    letters = "translate(id, '0123456789', 'abcdefghij')"
    english = spark.range(120_000).selectExpr("id % 1000 AS doc", f"concat({letters}, ' ', {letters}) AS word")
    english = english.groupBy("doc").agg(F.array_join(F.collect_list("word"), " ").alias("text"))
    rare = [f"{a}{b}" for a in ("zu", "zo", "xu", "xo") for b in "klmnpqrstv"]
    labelled = english.selectExpr("text", "'en' AS lang").union(
        spark.createDataFrame([(" ".join(rare), "xx")], "text string, lang string"))
    model = language_id.fit(labelled, "text", "lang")
    texts = [(0, " ".join(rare[::3])), (1, rare[0]), (2, "bcd"), (3, "bcd cde bbbbb jihg"), (4, "zulm")]
    out = language_id.identify(spark.createDataFrame(texts, "id long, text string"), "id", "text", model)
    assert {r.id: r.lang for r in out.collect()} == {0: "xx", 1: "xx", 2: "en", 3: "en", 4: "xx"}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit(empty, "text", "lang")
    df = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language_id.identify(df, "doc_id", "text", model).first().lang == "und"
    assert language_id.identify(empty, "doc_id", "text", model).count() == 0
