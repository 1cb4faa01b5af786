"""Exact distributed quantiles, global ranks and box figures."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkstat.operators.indicators import box_summary, flag_outliers


def _groups(spark, data):
    rows = [(g, v) for g, vals in data.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_outlier_fence_example(spark):
    df = _groups(spark, {"a": [1.0, 2.0, 3.0, 10.0], "b": [5.0] * 4})
    flags = flag_outliers(df, "g", "v").collect()
    flagged = sorted((r["g"], r["v"]) for r in flags if r["indOutlier"] == "Atípico")
    assert flagged == [("a", 10.0)]


def test_box_summary_whiskers(spark):
    df = _groups(spark, {"a": [1.0, 2.0, 3.0, 10.0, -20.0]})
    r = box_summary(df, "g", "v").first()
    xs = [1.0, 2.0, 3.0, 10.0, -20.0]
    q1, q3 = np.percentile(xs, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r["bigote_inf"] == min(x for x in xs if x >= lo)
    assert r["bigote_sup"] == max(x for x in xs if x <= hi)
    assert r["atipicos"] == sum(1 for x in xs if x < lo or x > hi)
