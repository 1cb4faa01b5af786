"""Name normalisation, decoding, number parsing and Jaccard distance."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkstat.functions import (
    blank_to_null,
    char_set,
    decode_latin1,
    jaccard_distance,
    normalize_name,
    parse_number,
    recode_values,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("  MEDE%LLÍN  ", "Medellin"),
    ("valle  del # cauca", "Valle Del Cauca"),
    ("ITAGÜÍ", "Itagüi"),
    ("NARIÑO", "Nariño"),
    ("MIRITÍ-PARANÁ", "Miriti-Parana"),
    ("san josé\tdel  guaviare", "San Jose Del Guaviare"),
    ("3er anillo", "3er Anillo"),
    ("o'higgins", "Ohiggins"),
    ("x.y", "X.Y"),
])
def test_normalize_name(spark, raw, expected):
    assert _one(spark, normalize_name("v"), raw) == expected


def test_only_stripped_characters_become_null(spark):
    assert _one(spark, blank_to_null(normalize_name("v")), "#?*") is None


def test_blank_to_null_keeps_a_space(spark):
    assert _one(spark, blank_to_null("v"), "") is None
    assert _one(spark, blank_to_null("v"), " ") == " "


def test_decode_latin1(spark):
    assert _one(spark, decode_latin1("v"), bytes([0x4E, 0x61, 0x72, 0x69, 0xF1, 0x6F]),
                "v binary") == "Nariño"


@pytest.mark.parametrize("raw, comma, expected", [
    ("12,5", True, 12.5), ("1.234,5", True, None), ("", True, None),
    (" 12 ", False, 12.0), ("1e3", False, 1000.0), ("1f", False, None),
    ("N/D", False, None), ("-3.5", False, -3.5), (".5", False, 0.5), ("40,7", False, None),
])
def test_parse_number(spark, raw, comma, expected):
    assert _one(spark, parse_number("v", decimal_comma=comma), raw) == expected


@pytest.mark.parametrize("a, b, expected", [
    ("Cali", "Clia", 0.0), ("Cali", "cali", 2 / 5), ("ña", "üa", 2 / 3), ("", "", 0.0),
])
def test_jaccard_distance(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(jaccard_distance(char_set("a"), char_set("b")).alias("d")).first()["d"]
    assert got == pytest.approx(expected)


def test_recode_values(spark):
    m = {"Cali": "Valle Del Cauca", "Cartagena": "Bolivar"}
    df = spark.createDataFrame([("Cali",), ("Cartagena",), ("Medellin",), (None,)], "v string")
    got = [r["r"] for r in df.select(recode_values("v", m).alias("r")).collect()]
    assert got == ["Valle Del Cauca", "Bolivar", "Medellin", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aAñÑüÜéÉíÍ %>&!'#?*-.1 \t", max_size=12), min_size=1,
                max_size=8))
def test_normalize_is_idempotent_and_ignores_case_and_stripped(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = normalize_name("v")
    rows = df.select(
        once.alias("a"), normalize_name(once).alias("b"),
        normalize_name(F.upper("v")).alias("c"),
        normalize_name(F.concat(F.lit("#  "), F.col("v"), F.lit("* "))).alias("d")).collect()
    for r in rows:
        assert r["a"] == r["b"]
        assert r["a"] == r["c"]
        assert r["a"] == r["d"]
