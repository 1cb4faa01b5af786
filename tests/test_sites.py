"""Licences over time, owners, delivered updates, staged files and municipality clusters."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from linkstat.operators import sites
from linkstat.plans import registry_jobs, staging_jobs


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_coverage_by_year_counts_licences_in_force(spark):
    # Made-up licences: three written forms, a day the calendar lacks, expiry before filing.
    licences = [("N", 10.0, "31/12/2020", "2022-12-30"), ("N", None, "20200101", "2020-12-31"),
                ("N", 10.0, "2021-02-30", "2023-01-01"), ("N", 10.0, "2022-05-01", "2021-05-01"),
                (None, 5.0, "2022-06-01", "2099-01-01"), ("N", 10.0, None, "2022-01-01")]
    linked = spark.createDataFrame(
        licences, "Region string, Poblacion double, fecha_radicacion string, fecha_vencimiento string")
    places = spark.createDataFrame([("N", 10.0), ("N", None), (None, 5.0), ("S", None)],
                                   "Region string, Poblacion double")
    got = _sorted(sites.coverage_by_year(linked, places).collect())
    assert got == _sorted([
        ("N", 2020, 2, 1, 10.0, 10.0), ("N", 2021, 1, 1, 10.0, 10.0), ("N", 2022, 0, 0, 10.0, None),
        (None, 2020, 0, 0, 5.0, None), (None, 2021, 0, 0, 5.0, None), (None, 2022, 1, 1, 5.0, 5.0),
        ("S", 2020, 0, 0, None, None), ("S", 2021, 0, 0, None, None), ("S", 2022, 0, 0, None, None)])


def test_coverage_by_year_matches_a_count_per_day(spark):
    rng = random.Random(3)
    spans = [(date(rng.randint(2000, 2006), rng.randint(1, 12), rng.randint(1, 28)),
              date(rng.randint(2000, 2009), 12, rng.choice([30, 31]))) for _ in range(200)]
    linked = spark.createDataFrame([("R", 1.0, str(a), str(b)) for a, b in spans],
                                   "Region string, Poblacion double, fecha_radicacion string, "
                                   "fecha_vencimiento string")
    places = spark.createDataFrame([("R", 7.0)], "Region string, Poblacion double")
    got = {r["anio"]: r["vigentes"] for r in sites.coverage_by_year(linked, places).collect()}
    usable = [(a, b) for a, b in spans if a <= b]
    years = range(min(a.year for a, _ in usable), max(a.year for a, _ in usable) + 1)
    assert got == {y: sum(a <= date(y, 12, 31) <= b for a, b in usable) for y in years}


def test_concentration_of_entities(spark):
    rows = [("a", x) for x in ["n1"] * 3 + ["n2"] + [None] * 2] + [("b", None)] + \
        [(None, "n9"), (None, "n8")]
    got = {r["place"]: tuple(r)[1:] for r in sites.concentration(
        spark.createDataFrame(rows, "place string, nit string"), ["place"], "nit").collect()}
    assert got == {"a": (6, 2, 2, "n1", 0.75, 0.625), "b": (1, 1, 0, None, None, None),
                   None: (2, 0, 2, "n8", 0.5, 0.5)}


def test_deliveries_replace_and_add_sites(spark):
    registry = spark.createDataFrame(
        [("1", "old"), ("1", "older"), ("2", "kept"), ("2", "kept"), (None, "blank")], "code string, v string")
    delivered = spark.createDataFrame(
        [("1", "late", "f2", 2), ("1", "early", "f1", 9), ("3", "new", "f1", 3), ("1", None, "f2", 10),
         (None, "lost", "f2", 4)], "code string, v string, archivo string, linea bigint")
    updated = sites.apply_deliveries(registry, delivered, "code")
    want = [("1", None, "Actualizado", "f2", 10), ("3", "new", "Nuevo", "f1", 3),
            ("2", "kept", "Registro", None, None), ("2", "kept", "Registro", None, None),
            (None, "blank", "Registro", None, None)]
    assert _sorted(updated.collect()) == _sorted(want)
    again = sites.apply_deliveries(updated.select("code", "v"), delivered, "code").select("code", "v")
    assert _sorted(again.collect()) == _sorted(updated.select("code", "v").collect())


def test_delivered_files_become_staged_tables(spark, tmp_path):
    # Made-up deliveries with a quoted separator, quotes, a line break and bytes that are not UTF-8.
    (tmp_path / "m.csv").write_bytes(
        "Departamento;Dep;Municipio;Depmun;Superficie;Poblacion;Irural;Region\n"
        "Antioquia ;05;Medellín;05001;61,46;2400;10;West\n"
        '"A;B";08;"Say ""x""\nhere";08001;;;;North\n'.encode())
    (tmp_path / "p.csv").write_bytes(
        b"depa_nombre;muni_nombre;codigo_habilitacion;nits_nit;razon_social;clpr_nombre;nivel;caracter;"
        b"fecha_radicacion;fecha_vencimiento;clase_persona;naju_nombre\n"
        b"ANTIOQUIA;MEDELL\xcdN;0501;9;\xd1;IPS;;;;;;Privada\n")
    tables = str(tmp_path / "tables")
    sizes = {(r["tabla"], r["columna"]): (r["filas"], r["vacios"], r["octetos"])
             for r in staging_jobs.stage_registry_files(
                 spark, str(tmp_path / "m.csv"), str(tmp_path / "p.csv"), tables).collect()}
    assert len(sizes) == 20
    assert sizes["municipios", "Municipio"] == (2, 0, 9 + 12)
    assert sizes["municipios", "Superficie"] == (2, 1, 5)
    assert sizes["prestadores", "nivel"] == (1, 1, 0)
    names = {r["Departamento"]: r["Municipio"] for r in spark.read.parquet(f"{tables}/municipios.parquet").collect()}
    assert names == {"Antioquia ": "Medellín", "A;B": 'Say "x"\nhere'}
    assert bytes(spark.read.parquet(f"{tables}/prestadores.parquet").first()["muni_nombre"]) == b"MEDELL\xcdN"
    west = [r for r in registry_jobs.region_indicator(spark, tables).collect() if r["Region"] == "West"]
    assert [(r["PrestadoresR"], r["IndicadorR"]) for r in west] == [(1, 2400.0)]
