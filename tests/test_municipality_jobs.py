"""Municipality tables and models against counts in Python and NumPy fits."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from linkstat.operators.indicators import PLACE_KEYS
from linkstat.plans import registry_jobs


@pytest.fixture(scope="module")
def features(spark, sf001):
    return registry_jobs.municipality_segments(spark, sf001).collect()


def test_maps_count_every_category(spark, sf001, features):
    counts = {"naturaleza": defaultdict(Counter), "clase": defaultdict(Counter)}
    for r in registry_jobs.link_providers(spark, sf001).collect():
        place = tuple(r[k] for k in PLACE_KEYS)
        counts["naturaleza"][place][r["naju_nombre"] or "NA"] += 1
        counts["clase"][place][r["clpr_nombre"] or "NA"] += 1
    for column, by_place in counts.items():
        values = set().union(*by_place.values())
        assert "NA" in values
        assert {tuple(r[k] for k in PLACE_KEYS): r[column] for r in features} == {
            place: {v: c[v] for v in values} for place, c in by_place.items()}
    assert any(n == 0 for r in features for n in r["naturaleza"].values())


def test_segment_means(spark, sf001, features):
    groups = defaultdict(list)
    for r in features:
        values = {c: r[c] for c in ("Indicador", "Poblacion", "Irural", "Superficie")}
        for name, v in {**values, **r["naturaleza"], **r["clase"]}.items():
            if name != "NA":  # both maps hold it
                groups[r["cat_tam"], r["indOutlier"], name].append(v)
    got = {tuple(r)[:3]: r["Media"] for r in registry_jobs.segment_means_long(spark, sf001).collect()
           if r["Variable"] != "NA"}
    profile = {(r["cat_tam"], r["indOutlier"]): r for r in registry_jobs.segment_profile(spark, sf001).collect()}
    assert set(got) == set(groups)
    for (band, flag, name), values in groups.items():
        want = None if None in values else pytest.approx(np.mean(values), abs=0.0501)
        assert got[band, flag, name] == want
        row = profile[band, flag].asDict()
        assert {**row["naturaleza"], **row["clase"], **row}[name] == want
