"""Counts equal a plain count in Python, and rules reject what breaks them."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from linkstat.llm import jobs, quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_documents_equal_plain_counts(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    out = jobs.judge_quality(spark, odd).collect()
    assert len(out) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in out:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(docs[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_good_documents_stay_and_junk_goes(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = jobs.judge_quality(spark, sf001).join(labels, "doc_id").where("n_words >= 50").collect()
    good = [r.kept for r in judged if r.quality == 1]
    junk = [r.kept for r in judged if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.05 * len(junk)


def test_odd_texts(spark):
    texts = [None, "", " \n\n ", "a b c a b c", "a a a a", "x\nx\n\n\nx", "é # b", "w " * 100_000,
             "a b", "a b c a b c"]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                               "doc_id long, text string, rejected_by string")
    text = F.col("text")
    counted = df.select("doc_id", F.size(quality.words(text)), quality.word_chars(text),
                        quality.symbol_count(text), quality.repeated_lines(text),
                        quality.repeated_words(text)).collect()
    assert {r[0]: tuple(r[1:]) for r in counted} == {i: plain_counts(t) for i, t in enumerate(texts)}
    out = quality.apply_rules(df, "text")
    assert out.columns == df.columns and out.where("rejected_by IS NULL").count() == 0
    assert quality.apply_rules(df.limit(0), "text").count() == 0


def test_long_words_of_scripts_without_spaces(spark):
    """Made-up articles of 60 paragraphs without spaces; only the Latin one is junk."""
    rng = random.Random(1)

    def article(first, letters, stop):
        return "\n".join("".join(chr(first + rng.randrange(letters)) for _ in range(99)) + stop
                         for _ in range(60))

    texts = [("zh", article(0x4E00, 5_000, "。")), ("ja", article(0x3042, 80, "。")),
             ("th", article(0x0E01, 46, " ")), ("latin", article(ord("a"), 26, "."))]
    out = quality.apply_rules(spark.createDataFrame(texts, "id string, text string"), "text")
    assert {r.id: r.rejected_by for r in out.collect()} == {
        "zh": None, "ja": None, "th": None, "latin": "word_length"}


def test_rules_that_reject_most_come_first(spark):
    df = spark.range(20_000).withColumn("text", F.lit("x"))
    rules = {"none": F.col("id") < 0, "half": F.col("id") % 2 == 0, "unknown": F.lit(None).cast("boolean")}
    assert quality.order_rules(df, rules)[0] == "half"
    out = quality.apply_rules(df, "text", rules)
    assert {r.rejected_by: r["count"] for r in out.groupBy("rejected_by").count().collect()} == {
        "half": 10_000, None: 10_000}


def test_texts_with_vowel_signs_stay(spark):
    # Made-up sentences of common words, shuffled so that they do not repeat.
    words = {"my": "မြန်မာ နိုင်ငံ တွင် ကျောင်းသား များ သည် စာအုပ် ဖတ် ကြ၏ မိုးရွာ နေသည် ရေကြည် သောက်ပါ",
             "hi": "हिन्दी में लिखी हुई किताबें बच्चों को बहुत पसंद आती हैं और वे रोज़ पढ़ते हैं",
             "ta": "தமிழ் மொழியில் எழுதிய புத்தகங்கள் குழந்தைகளுக்கு மிகவும் பிடிக்கும் அவர்கள் தினமும் படிக்கிறார்கள்"}
    rng = random.Random(2)
    rows = [(lang, " ".join(rng.choice(text.split()) for _ in range(120)) + "။") for lang, text in words.items()]
    df = spark.createDataFrame(rows, "lang string, text string")
    out = quality.apply_rules(df, "text", order=[*quality.default_rules(F.col("text"))]).collect()
    assert {r.lang: r.rejected_by for r in out} == dict.fromkeys(words)
