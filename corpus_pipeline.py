"""From raw documents to token ids, in stages that each write a table.

``STAGES`` lists the stages in order.  A stage takes what the one before it
kept and returns the columns of ``documents``; the last returns token ids.
Repeated rows and null ids are documents like any other, and further columns
of any name keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.llm import bpe, decontamination, jobs, quality, simhash, substrings
from linkstat.llm.tables import read_table, small
from linkstat.sources.sinks import materialize


def _columns(docs: DataFrame) -> list[Column]:
    """All columns of ``docs``, whatever their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def _packed(docs: DataFrame) -> DataFrame:
    """Every document as ``row``, apart from what a stage works on, so that no names clash."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.select(F.struct(*_columns(docs)).alias("row"), key.alias("key"), "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.apply_rules(_packed(docs), "text").where("rejected_by IS NULL").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    packed = _packed(docs)
    groups = simhash.near_duplicate_groups(packed, "key", "text", shingle_words=4, distance=4)
    rows = (groups.groupBy(F.col("id").alias("other"))
            .agg(F.first(F.col("id").eqNullSafe(F.col("component_id"))).alias("first"),
                 F.count("*").alias("rows")))
    # Most documents are the first of their group and occur once: only the others are joined.
    others = rows.where("NOT first OR rows > 1").checkpoint()
    marked = packed.join(small(others), packed["key"].eqNullSafe(others["other"]), "left")
    once = marked.where("first IS NULL")
    repeated = marked.where("first").dropDuplicates(["key"])
    return once.union(repeated).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur again; none that is then empty."""
    others = _columns(docs.drop("text", "n_chars"))
    packed = docs.select(F.struct(*others).alias("row"), "text")
    left = substrings.remove_repeated_passages(packed, "row", "text", length=35).where("text != ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col(f"id.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside benchmark passages."""
    found = decontamination.find_passages(
        _packed(docs), "row", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return found.where(~decontamination.is_contaminated()).select("id.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them returns its text."""
    vocabulary = jobs.default_vocabulary(spark)
    tokens = bpe.round_trip(_packed(docs), "key", "text", vocabulary)
    return tokens.select("id.doc_id", "ids", (F.xxhash64("decoded") == F.col("id.text_hash"))
                         .alias("lossless"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents``, each to the table that the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
