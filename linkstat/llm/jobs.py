"""One job per operator over a folder of tables.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``, reads
the whole table and reports one row per document or page, with digests in
place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.llm import (
    bpe, decontamination, html_text, language_id, language_model, quality,
    sharding, simhash, substrings, token_alignment, token_store, url_filter)
from linkstat.llm.tables import read_table
from linkstat.sources.sinks import materialize

#: Decisions that hold whatever the list of repeated addresses says.
ADDRESS_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    found = decontamination.find_passages(
        read_table(spark, tables_dir, "documents"), "doc_id", "text",
        read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.apply_rules(docs, "text").select(
        "doc_id", F.size(quality.words(text)).cast("long").alias("n_words"),
        quality.word_chars(text).alias("word_chars"),
        quality.symbol_count(text).alias("n_symbols"),
        quality.repeated_lines(text).alias("n_dup_lines"),
        quality.repeated_words(text).alias("n_repeat_words"), F.col("rejected_by").isNull().alias("kept"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.col("kept")))


def judge_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl the address of every page again.

    A rule for the host and path decides first.  Otherwise an address, with
    its query, that the crawl delivered more than once is blocked, and any
    other is allowed.
    """
    url = F.col("url")
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", url_filter.url_host(url).alias("host"), url_filter.url_path(url).alias("path"))
    address = url_filter.url_page(url)
    repeated = pages.groupBy(address.alias("key")).count().where("count > 1 AND key != ''").select("key")
    flagged = url_filter.flag_listed(pages, address, repeated)
    rule = url_filter.matching_rule(ADDRESS_RULES, F.col("host"), F.col("path"))
    listed = F.when(F.col("listed"), "block").otherwise("allow")
    return flagged.select("page_id", "host", "path", rule["rule"].alias("rule"),
                          F.coalesce(rule["verdict"], listed).alias("verdict"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard 0 to 39 of every document, its place in the shard, and its shard among 41."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), "doc_id", "text", shingle_words=4, distance=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def default_vocabulary(spark: SparkSession) -> bpe.Vocabulary:
    """The byte-level vocabulary of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary.load(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def token_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    tokens = bpe.round_trip(docs, "doc_id", "text", vocabulary)
    return tokens.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(read_table(spark, tables_dir, "documents"), default_vocabulary(spark))


def held_out(id_col: str, parts: int) -> Column:
    """Whether a document belongs to the part that models do not learn from.

    Ids are dealt into ``parts`` parts by the CRC-32 of their text; part 2
    is held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out("doc_id", 4)), "text", "lang")
    return language_id.identify(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"),
        held_out("id", 4).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that the corpus has more than once."""
    left = substrings.remove_repeated_passages(
        read_table(spark, tables_dir, "documents"), "doc_id", "text", length=35)
    kept = F.array_join(quality.words(F.col("text")), " ")
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                       F.sha2(kept, 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_model.fit(spark, docs.where(~held_out("doc_id", 7)), "text")
    return language_model.score(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), held_out("id", 7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract(pages, "page", "html").select(
        "id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to binary files, and check what is read back by its id."""
    docs = read_table(spark, tables_dir, "documents")
    store = token_store.write(docs, "doc_id", "text", f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    return token_store.checksums(docs, "doc_id", store).withColumnRenamed("id", "doc_id")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned tokens of two tokenizers for every document, and how usual their links are."""
    files = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align(read_table(spark, tables_dir, "documents"), "doc_id", "text", *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    digests = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return token_alignment.rate_links(digests, token_alignment.count_links(digests, *files)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
