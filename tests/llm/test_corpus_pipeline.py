"""Every stage takes effect on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from linkstat.llm import jobs


def test_stages_on_made_up_documents(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = jobs.judge_quality(spark, sf0001).where("kept").select("doc_id")
    texts = [r.text for r in source.join(good, "doc_id").orderBy("doc_id").limit(12).collect()]
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    passage = " ".join(f"shared{i}" for i in range(60))
    plain = " ".join(f"own{i}" for i in range(200))
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", None, 1), (101, texts[0], None, "s", 1), (101, texts[0], None, "s", 1),
             (102, "too short", "en", "s", 9), (103, None, None, None, None),
             (104, f"{plain} {passage}", "en", "s", 1), (105, f"{passage} {plain[::-1]}", "en", "s", 1),
             (106, " ".join(f"x{i}" for i in range(90)) + " " + item, "en", "s", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs, kept = df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == df.columns
        kept.append({r.doc_id: r for r in docs.collect()})
        assert len(kept[-1]) == docs.count() - (len(kept) == 1)  # 101 comes twice at first
    ids = [set(k) for k in kept]
    assert {102, 103}.isdisjoint(ids[0]) and {100, 101, 104, 105, 106} <= ids[0]
    assert {100, 101}.isdisjoint(ids[1]) and {0, 104, 105, 106} <= ids[1]
    assert "shared5" not in kept[2][104].text and kept[2][104].n_chars == len(kept[2][104].text)
    assert 106 in ids[2] and 106 not in ids[3] and 104 in ids[3]
    tokens = corpus_pipeline.encode_tokens(spark, docs, sf0001).collect()
    assert {t.doc_id for t in tokens} == ids[3] and all(t.lossless and t["ids"] for t in tokens)


def test_run_keeps_most_clean_documents(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001)
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    assert tokens.count() > 80 and tokens.where("NOT lossless").count() == 0
    assert tokens.join(labels.where("quality = 0"), "doc_id").count() == 0


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0


def test_further_columns_keep_their_values(spark, sf0001):
    names = ["first", "rows", "_key", "key", "row", "a.b", "rejected_by", "id", "other"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "*", *[f"concat('{name}', doc_id) AS `{name}`" for name in names])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
    rows = docs.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert corpus_pipeline.encode_tokens(spark, docs, sf0001).count() == len(rows)
