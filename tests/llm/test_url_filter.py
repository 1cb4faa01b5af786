"""Rules and the filter cascade decide as plain sets and strings do."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkstat.llm import jobs, url_filter


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


@pytest.mark.parametrize("max_keys", [url_filter.MAX_KEYS, 150])
def test_cascade_is_exact(spark, max_keys):
    df = spark.range(4_000).select(F.when(F.col("id") % 50 > 0, F.concat(F.lit("k"), F.col("id") % 3_000))
                                   .alias("k"), F.lit(1).alias("listed"), F.lit(2).alias("key"))
    listed = spark.range(0, 6_000, 7).select(F.concat(F.lit("k"), "id").alias("x"))
    listed = listed.union(listed.limit(9)).union(spark.createDataFrame([(None,)], "x string"))
    out = url_filter.flag_listed(df, F.col("k"), listed, max_keys=max_keys).collect()
    assert len(out) == 4_000
    assert all(r.listed == (r.k is not None and int(r.k[1:]) % 7 == 0) for r in out)


def test_empty_list_and_empty_table(spark):
    df = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.listed for r in url_filter.flag_listed(df, df.k, df.limit(0)).collect()] == [False, False]
    assert url_filter.flag_listed(df.limit(0), F.col("k"), df).count() == 0


def test_rules_and_address_parts(spark):
    urls = ["http://A.Example.org/en/12?x#y", "https://example.org", "x://b.example.org/es/", "nothing",
            None, "", "http://notexample.com/de/1", "http://com/de/", "s://h?q=http://other/", "a\n://É.COM/fr/\nz#"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_filter.url_host(df.url), url_filter.url_path(df.url)
    out = df.select("url", host.alias("h"), path.alias("p"),
                    url_filter.matching_rule(jobs.ADDRESS_RULES, host, path).alias("r")).collect()
    assert [(r.h, r.p) for r in out] == [plain_parts(u) for u in urls]
    assert [r.r and r.r.rule for r in out] == [
        "example.org/en/1", None, "example.org/es/", None, None, None, "com/de/", "com/de/", None, "com/fr/"]


def test_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    keys = ["".join(plain_parts(p.url)) for p in pages]
    out = {r.page_id: r for r in jobs.judge_addresses(spark, odd).collect()}
    for page, key in zip(pages, keys):
        r = out[page.page_id]
        assert (r.host, r.path) == plain_parts(page.url)
        if r.rule is None:
            assert r.verdict == ("block" if key and keys.count(key) > 1 else "allow")


def test_pages_that_differ_in_their_query(spark):
    urls = ["http://A.net/p?id=1", "http://a.net/p?id=2#top", "http://a.net/p?id=1#x", "none", None, "http://b.net?q/r"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(url_filter.url_page(F.col("url"))).collect()] == [
        "a.net/p?id=1", "a.net/p?id=2", "a.net/p?id=1", "", "", "b.net?q/r"]
