"""Exact and nearest-name linkage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkstat.operators import clean, indicators, link
from linkstat.plans import registry_jobs, stages

from brute_force import jaccard, nearest

MUNI_SCHEMA = ("Departamento string, Dep string, Municipio string, Depmun string, "
               "Superficie string, Poblacion string, Irural string, Region string")
PREST_COLS = ["depa_nombre", "muni_nombre", "codigo_habilitacion", "nits_nit", "razon_social",
              "clpr_nombre", "nivel", "caracter", "fecha_radicacion", "fecha_vencimiento",
              "clase_persona", "naju_nombre"]


@pytest.fixture(scope="module")
def small_registry(spark):
    # Made-up registry rows for the test.
    dim = spark.createDataFrame([
        ("Antioquia", "05", "Medellin", "05001", "1,0", "2400", "10", "West"),
        ("Antioquia", "05", "Itagüi", "05360", "1,0", "300", "10", "West"),
        ("Atlantico", "08", "Barranquilla", "08001", "1,0", "1200", "10", "North"),
        ("Bolivar", "13", "Cartagena De Indias", "13001", "1,0", "1000", "10", "North"),
        ("Valle Del Cauca", "76", "Cali", "76001", "1,0", "2100", "10", "West"),
        ("Amazonas", "91", "Leticia", "91001", "1,0", "50", "10", "South"),
    ], MUNI_SCHEMA)
    facts = spark.createDataFrame([
        ("ANTIOQUIA", "MEDELLÍN", "1", "n1", "A", "IPS", "", "", "", "", "", "Privada"),
        ("Antioquia", "ITAGUI", "2", "n1", "A", "IPS", "", "", "", "", "", "Privada"),
        ("Cali", "CALI", "3", "n2", "B", "IPS", "", "", "", "", "", "Pública"),
        ("Cartagena", "CARTAGENA", "4", "", "C", "IPS", "", "", "", "", "", "Privada"),
    ], ", ".join(f"{c} string" for c in PREST_COLS))
    return clean.clean_municipios(dim), clean.clean_prestadores(facts)


def test_hand_linkage(spark, small_registry):
    dim, facts = small_registry
    linked = link.link_records(facts, dim)
    got = {r["codigo_habilitacion"]: (r["Depmun"], r["tCruce"], r["no_sedes"])
           for r in linked.collect()}
    assert got == {"1": ("05001", "Exacto", 2), "2": ("05360", "Distancia", 2),
                   "3": ("76001", "Exacto", 1), "4": ("13001", "Distancia", 1)}
    pairs = facts.select("depa_nombre", "muni_nombre").distinct()
    cw = {(r["depa_nombre"], r["muni_nombre"]): r["distProm"]
          for r in link.resolve_pairs(pairs, dim).filter("tCruce = 'Distancia'").collect()}
    assert cw[("Antioquia", "Itagui")] == pytest.approx(1 / 7)
    assert cw[("Bolivar", "Cartagena")] == pytest.approx(3 / 13)


def test_hand_region_indicator(spark, small_registry):
    dim, facts = small_registry
    pairs = facts.select("depa_nombre", "muni_nombre").distinct()
    res = link.resolve_pairs(pairs, dim)
    linked = link.link_records(facts, dim, resolution=res)
    uncovered = link.uncovered_dimension(dim, res)
    assert sorted(r["Municipio"] for r in uncovered.collect()) == ["Barranquilla", "Leticia"]
    rows = indicators.municipality_provider_counts(linked, uncovered)
    got = {r["Region"]: (r["nMun"], r["PrestadoresR"], r["PoblacionR"], r["IndicadorR"], r["orden"])
           for r in indicators.region_indicator(rows).collect()}
    assert got == {"West": (3, 3, 4800.0, 1600.0, 1), "North": (2, 1, 2200.0, 2200.0, 2),
                   "South": (1, 0, 50.0, None, 3)}


def test_null_keys_match_exactly(spark):
    dim = clean.clean_municipios(spark.createDataFrame(
        [("A", "01", "", "01001", "1", "10", "1", "R")], MUNI_SCHEMA))
    facts = clean.clean_prestadores(spark.createDataFrame(
        [("A", "", "1", "x", "r", "c", "", "", "", "", "", "n"),
         ("", "Zeta", "2", "x", "r", "c", "", "", "", "", "", "n")],
        ", ".join(f"{c} string" for c in PREST_COLS)))
    got = {r["codigo_habilitacion"]: (r["tCruce"], r["Depmun"], r["depa_nombre"], r["muni_nombre"])
           for r in link.link_records(facts, dim).collect()}
    assert got["1"] == ("Exacto", "01001", "A", None)
    assert got["2"] == ("Distancia", None, None, None)


def _check_against_brute_force(spark, left_rows, right_rows, bounds=link.SCORE_BOUNDS):
    left = spark.createDataFrame(left_rows, "l_dep string, l_mun string")
    right = spark.createDataFrame(right_rows, "r_dep string, r_mun string, r_key string")
    got = {(r["l_dep"], r["l_mun"]): (r["r_dep"], r["r_mun"], r["score"])
           for r in link.nearest_pairs(left, right, bounds).collect()}
    want = nearest(left_rows, right_rows)
    assert set(got) == set(want)
    for k, (d, m, s) in want.items():
        assert got[k][2] == pytest.approx(s, abs=1e-12), k
        assert got[k][:2] == (d, m), k


def test_pruned_search_equals_all_pairs_on_random_names(spark):
    rng = random.Random(7)
    alphabet = "abcdeñüfgh ijklmnoAB"

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(n))
    right = [(word(rng.randint(3, 9)), word(rng.randint(1, 12)), f"{i:05d}") for i in range(60)]
    right = list({(d, m): (d, m, k) for d, m, k in right}.values())
    right.append(("qqq", "zzz", None))
    left = list({(word(rng.randint(1, 9)), word(rng.randint(1, 12))) for _ in range(80)})
    left += [("XYZ", "WVU"), ("q", "Q")]  # share no character, or only a department one
    left += [("", "abc"), ("abc", "")]
    for bounds in (link.SCORE_BOUNDS, (0.3,), ()):
        _check_against_brute_force(spark, left, right, bounds)


def test_ties_go_to_the_smallest_key(spark):
    right = [("ab", "cd", "002"), ("ba", "dc", "001"), ("ab", "dc", None)]
    _check_against_brute_force(spark, [("ab", "cd"), ("zz", "zz")], right)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crosswalk_equals_all_pairs_on_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    cw = registry_jobs.name_crosswalk(spark, tables)
    dim = stages.clean_municipios(spark, tables)
    right = [(r["r_dep"], r["r_mun"], r["r_key"]) for r in link.dimension_pairs(dim).collect()]
    rows = cw.collect()
    left = [(r["depa_nombre"], r["muni_nombre"]) for r in rows
            if r["depa_nombre"] is not None and r["muni_nombre"] is not None]
    want = nearest(left, right)
    for r in rows:
        k = (r["depa_nombre"], r["muni_nombre"])
        if k in want:
            assert (r["Departamento"], r["Municipio"]) == want[k][:2], k
            assert r["distProm"] == pytest.approx(want[k][2], abs=1e-12)
        else:
            assert r["Departamento"] is None and r["distProm"] is None


def test_approximate_crosswalk_returns_true_distances(spark, sf001):
    exact = {(r[0], r[1]): r[4] for r in registry_jobs.name_crosswalk(spark, sf001).collect()}
    approx = registry_jobs.approx_name_crosswalk(spark, sf001).collect()
    assert len(approx) == len(exact)
    hits = sum(1 for r in approx if r[4] is not None
               and round(r[4], 12) == round(exact[(r[0], r[1])], 12))
    scored = sum(1 for r in approx if r[4] is not None)
    assert hits >= 0.99 * scored


def test_search_with_many_departments(spark):
    # Made-up names: every registry pair has a department of its own.
    rng = random.Random(11)

    def word(n):
        return "".join(rng.choice("abcdeñfgh ijk") for _ in range(n))
    right = list({(word(4), word(6)): None for _ in range(40)})
    right = [(d, m, f"{i:03d}") for i, (d, m) in enumerate(right)]
    left = list({(word(rng.randint(1, 6)), word(rng.randint(1, 8))) for _ in range(40)})
    _check_against_brute_force(spark, left, right)


def test_hot_entities_give_the_same_counts(spark, small_registry):
    dim, facts = small_registry
    normal = {r["codigo_habilitacion"]: r["no_sedes"] for r in link.link_records(facts, dim).collect()}
    split = {r["codigo_habilitacion"]: r["no_sedes"]
             for r in link.link_records(facts, dim, hot_rows=1).collect()}
    assert normal == split


def test_scored_candidates_hold_every_best_pair(spark):
    # Random made-up names: whatever the search prunes, every registry pair
    # that reaches the best score must be among the pairs it scored.
    rng = random.Random(5)
    alphabet = "abcdeñfgh ijklmAB"

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(n))
    right_rows = list({(word(rng.randint(3, 8)), word(rng.randint(1, 10))): None
                       for _ in range(50)})
    right_rows = [(d, m, f"{i:05d}") for i, (d, m) in enumerate(right_rows)]
    left_rows = list({(word(rng.randint(1, 8)), word(rng.randint(1, 10))) for _ in range(60)})
    left_rows.append(("XYZ", "WVU"))  # shares no character with any registry name
    left = spark.createDataFrame(left_rows, "l_dep string, l_mun string")
    right = spark.createDataFrame(right_rows, "r_dep string, r_mun string, r_key string")
    scored = []
    link.nearest_pairs(left, right, scored=scored)
    seen = set()
    for frame in scored:
        seen |= {tuple(map(frozenset, r)) for r in frame.collect()}
    for ld, lm in left_rows:
        scores = {(rd, rm): (jaccard(ld, rd) + jaccard(lm, rm)) / 2 for rd, rm, _ in right_rows}
        best = min(scores.values())
        for (rd, rm), s in scores.items():
            # One name stands for all that share no character with the searched one.
            if round(s, 12) == round(best, 12) and set(lm) & set(rm):
                assert tuple(map(frozenset, (ld, lm, rd, rm))) in seen, (ld, lm, rd, rm)


def test_candidate_stats_cover_every_unmatched_pair(spark, sf001):
    stats = registry_jobs.name_candidate_stats(spark, sf001)
    rows = stats.collect()
    unmatched = registry_jobs.name_crosswalk(spark, sf001).filter(
        F.col("depa_nombre").isNotNull() & F.col("muni_nombre").isNotNull())
    assert len(rows) == unmatched.count() > 0
    total = rows[0]["pares_registro"]
    assert total == stages.clean_municipios(spark, sf001).filter(
        F.col("Departamento").isNotNull() & F.col("Municipio").isNotNull()).select(
        "Departamento", "Municipio").distinct().count()
    assert all(0 <= r["candidatos"] <= total for r in rows)
    assert all(r["fraccion"] == pytest.approx(r["candidatos"] / total) for r in rows)
    # The pruning scores far fewer pairs than an all-pairs search.
    assert sum(r["candidatos"] for r in rows) < 0.5 * total * len(rows)


def test_approximate_search_scores_names_without_a_common_character(spark):
    # Made-up names: the municipality shares no letter with any registry name.
    dim = spark.createDataFrame([("Antioquia", "Medellin", "05001"), ("Cauca", "Cali", "76001")],
                                "Departamento string, Municipio string, Depmun string")
    facts = spark.createDataFrame([("Antioquia", "Xyz")], "depa_nombre string, muni_nombre string")
    row = link.name_crosswalk(facts, dim, exact=False).first()
    assert (row["Departamento"], row["distProm"]) == ("Antioquia", 0.5)


def test_few_departments_meet_beyond_the_bound(spark):
    # Made-up names of six letters.
    rng = random.Random(11)
    sets = sorted({"".join(sorted(rng.sample("abcdefghijklmnopqrstuvwxyz", 6))) for _ in range(600)})
    dimension = spark.createDataFrame([(s,) for s in sets], "rs_dep string")
    queries = spark.createDataFrame([(s,) for s in sets[::3]], "ls_dep string")
    departments = link._Departments(queries, dimension)
    asked = queries.withColumn("t", F.lit(0.3))
    met = link._similar_sets(asked, "ls_dep", departments.characters, departments.index,
                             departments.longest, together=2).select("ls_dep", "rs_dep").distinct().count()
    assert met < 0.1 * len(sets) * len(sets[::3])
    near = {(r.ls_dep, r.rs_dep) for r in departments.near(queries, 0.3).collect()}
    assert near == {(a, b) for a in sets[::3] for b in sets
                    if 1 - len({*a} & {*b}) / len({*a} | {*b}) <= 0.3}


def test_search_scores_few_names_of_a_large_department(spark):
    # Made-up names of nine letters, all in one department, searched with one letter changed.
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = sorted({"".join(sorted(rng.sample(letters, 9))) for _ in range(3000)})
    right = spark.createDataFrame([("Cauca", n, n) for n in names], "r_dep string, r_mun string, r_key string")
    asked = [n[1:] + "Z" for n in names[::10]]
    left = spark.createDataFrame([("Cauca", n) for n in asked], "l_dep string, l_mun string")
    scored = []
    found = link.nearest_pairs(left, right, scored=scored).collect()
    assert all(r.score == pytest.approx(0.1) for r in found)
    pairs = sum(frame.distinct().count() for frame in scored)
    assert pairs < 0.01 * len(names) * len(asked)


def test_far_names_score_only_the_nearest_of_their_department(spark):
    # Made-up names of nine letters that have little in common.
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = sorted({"".join(sorted(rng.sample(letters, 9))) for _ in range(500)})
    asked = sorted({"".join(sorted(rng.sample(letters, 9))) for _ in range(60)} - {*names})
    right = spark.createDataFrame([("Cauca", n, n) for n in names], "r_dep string, r_mun string, r_key string")
    left = spark.createDataFrame([("Cauca", n) for n in asked], "l_dep string, l_mun string")
    scored = []
    found = {r.l_mun: r.score for r in link.nearest_pairs(left, right, scored=scored).collect()}
    assert found == {a: pytest.approx(min(jaccard(a, n) for n in names) / 2) for a in asked}
    assert sum(frame.distinct().count() for frame in scored) < 0.025 * len(names) * len(asked)


def test_small_blocks_find_the_same_names(spark, monkeypatch):
    # Made-up names from more characters than a 64-bit word has bits.
    monkeypatch.setattr(link, "BLOCK_SIZES", (3, 5))
    rng = random.Random(9)
    alphabet = [chr(0x4E00 + i) for i in range(90)] + list("aeiou") * 9

    def word():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 7)))
    right = [(rng.choice(["Cauca", "Cesar", "Huila"]), word(), f"{i:03d}") for i in range(40)] + [("Cauca", "", "900")]
    left = [(rng.choice(["Cauca", "Cezar", "Xyz"]), word()) for _ in range(30)] + [("Cauca", "")]
    _check_against_brute_force(spark, list(dict.fromkeys(left)), right, ())
