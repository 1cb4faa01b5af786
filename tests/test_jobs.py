"""Jobs over the staged tables: reference SQL, invariants, streaming and the full run."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from linkstat.operators import clean, indicators, link
from linkstat.operators.aggregate import row_count_within
from linkstat.plans import (
    duckdb_sql, registry_jobs, stages)
from linkstat.streaming import region_indicator as stream_region

REFERENCE_SQL = {
    registry_jobs.clean_municipios: duckdb_sql.CLEAN_MUNICIPIOS_SQL,
    registry_jobs.clean_prestadores: duckdb_sql.CLEAN_PRESTADORES_SQL,
    registry_jobs.normalize_place_names: duckdb_sql.NORMALIZE_PLACE_NAMES_SQL,
    registry_jobs.exact_matches: duckdb_sql.EXACT_MATCHES_SQL,
    registry_jobs.unmatched_providers: duckdb_sql.UNMATCHED_PROVIDERS_SQL,
    registry_jobs.name_crosswalk: duckdb_sql.NAME_CROSSWALK_SQL,
    registry_jobs.repaired_providers: duckdb_sql.REPAIRED_PROVIDERS_SQL,
    registry_jobs.link_providers: duckdb_sql.LINK_PROVIDERS_SQL,
    registry_jobs.municipalities_without_providers: duckdb_sql.MUNICIPALITIES_WITHOUT_PROVIDERS_SQL,
    registry_jobs.municipality_provider_counts: duckdb_sql.MUNICIPALITY_PROVIDER_COUNTS_SQL,
    registry_jobs.region_indicator: duckdb_sql.REGION_INDICATOR_SQL,
    registry_jobs.department_indicator: duckdb_sql.DEPARTMENT_INDICATOR_SQL,
    registry_jobs.link_match_summary: duckdb_sql.LINK_MATCH_SUMMARY_SQL,
    registry_jobs.sites_per_entity_distribution: duckdb_sql.SITES_PER_ENTITY_DISTRIBUTION_SQL,
    registry_jobs.band_quartile_fences: duckdb_sql.BAND_QUARTILE_FENCES_SQL,
    registry_jobs.top_indicator_per_band: duckdb_sql.TOP_INDICATOR_PER_BAND_SQL,
    registry_jobs.region_box_summary: duckdb_sql.REGION_BOX_SUMMARY_SQL,
    registry_jobs.band_box_summary: duckdb_sql.BAND_BOX_SUMMARY_SQL,
}


def _rows(rows):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", list(REFERENCE_SQL), ids=lambda j: j.__name__)
def test_job_equals_reference_sql(spark, request, folder, job):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    for t in ("municipios", "prestadores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables, t)}.parquet'")
    want = _rows(con.execute(REFERENCE_SQL[job]).fetchall())
    got = _rows(job(spark, tables).collect())
    assert got == want


def test_region_totals_add_up(spark, sf001):
    rows = registry_jobs.municipality_provider_counts(spark, sf001)
    reg = registry_jobs.region_indicator(spark, sf001)
    linked = registry_jobs.link_providers(spark, sf001).count()
    assert reg.agg(F.sum("PrestadoresR")).first()[0] == linked
    assert rows.agg(F.sum("Prestadores")).first()[0] >= linked
    assert sorted(r["orden"] for r in reg.collect()) == list(range(1, reg.count() + 1))
    zeros = rows.filter("Prestadores = 0").count()
    assert zeros == registry_jobs.municipalities_without_providers(spark, sf001).count()


def test_department_rows_carry_their_region(spark, sf001):
    dep = registry_jobs.department_indicator(spark, sf001).collect()
    reg = {r["Region"]: r for r in registry_jobs.region_indicator(spark, sf001).collect()}
    for r in dep:
        assert r["PrestadoresR"] == reg[r["Region"]]["PrestadoresR"]
    ordered = sorted(dep, key=lambda r: r["orden"])
    keys = [((r["Region"] is None, r["Region"] or ""),
             (r["IndicadorD"] is None, r["IndicadorD"] or 0.0)) for r in ordered]
    assert keys == sorted(keys)


def test_segments_and_profile_agree(spark, sf001):
    seg = registry_jobs.municipality_segments(spark, sf001).toPandas()
    prof = {(r["cat_tam"], r["indOutlier"]): r
            for r in registry_jobs.segment_profile(spark, sf001).collect()}
    for (band, flag), grp in seg.groupby(["cat_tam", "indOutlier"], dropna=False):
        key = (None if band != band else band, None if flag != flag else flag)
        r = prof[key]
        assert r["no_municipios"] == len(grp)
        if grp["Irural"].notna().all():
            assert r["Irural"] == pytest.approx(round(grp["Irural"].mean(), 1), abs=0.051)
    fences = {r["cat_tam"]: r for r in registry_jobs.band_quartile_fences(spark, sf001).collect()}
    for band, grp in seg.groupby("cat_tam", dropna=False):
        key = None if band != band else band
        vals = grp["Indicador"].dropna()
        assert fences[key]["n"] == len(vals)
        if len(vals):
            assert fences[key]["Q3"] == pytest.approx(vals.quantile(0.75), rel=1e-12)
            assert fences[key]["atipicos"] == int((vals > fences[key]["cerca"]).sum())
            assert (grp["indOutlier"] == "Atípico").sum() == fences[key]["atipicos"]


def test_conflicting_measure_fails_the_job(spark):
    # Made-up registry: one name pair filed twice with two populations.
    dim = clean.clean_municipios(spark.createDataFrame(
        [("A", "01", "X", "01001", "1", "10", "1", "R"),
         ("A", "01", "X", "01001", "1", "20", "1", "R")],
        "Departamento string, Dep string, Municipio string, Depmun string, "
        "Superficie string, Poblacion string, Irural string, Region string"))
    facts = clean.clean_prestadores(spark.createDataFrame(
        [("A", "X", "1", "n", "r", "c", "", "", "", "", "", "Privada")],
        ", ".join(f"c{i} string" for i in range(12))).toDF(
        "depa_nombre", "muni_nombre", "codigo_habilitacion", "nits_nit", "razon_social",
        "clpr_nombre", "nivel", "caracter", "fecha_radicacion", "fecha_vencimiento",
        "clase_persona", "naju_nombre"))
    linked = link.link_records(facts, dim)
    with pytest.raises(Exception, match="more than one value"):
        indicators.municipality_table(linked).collect()


def test_streamed_region_indicator_equals_batch(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "prestadores.parquet"))
    src = str(tmp_path / "arrivals")
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=9)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    got = stream_region.stream_region_indicator(
        stream, stages.clean_municipios(spark, sf0001), str(tmp_path / "state"),
        str(tmp_path / "ckpt"))
    want = registry_jobs.region_indicator(spark, sf0001)
    assert _rows(got.collect()) == _rows(want.collect())


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    facts = stages.clean_prestadores(spark, sf0001)
    dim = stages.clean_municipios(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            pairs = facts.repartition(int(parts)).select("depa_nombre", "muni_nombre").distinct()
            res = link.resolve_pairs(pairs, dim)
            linked = link.link_records(facts, dim, resolution=res)
            rows = indicators.municipality_provider_counts(
                linked, link.uncovered_dimension(dim, res))
            seg = indicators.municipality_segments(indicators.municipality_table(linked))
            results.append((_rows(indicators.region_indicator(rows).collect()),
                            _rows(indicators.band_fences(seg).collect()),
                            _rows(linked.select("codigo_habilitacion", "Depmun", "no_sedes")
                                  .collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_indicator_plans_do_not_repeat_their_input(spark, sf0001):
    linked = stages.linked_base(spark, sf0001)

    def scans(df):
        plan = df._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
        return plan.count("tCruce")

    assert scans(linked) == 1
    table = indicators.municipality_table(linked)
    assert scans(table) == 1
    segments = indicators.municipality_segments(table)
    assert scans(segments) == 1
    assert scans(indicators.band_fences(segments)) <= 2


def test_streamed_region_indicator_resumes_after_restart(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "prestadores.parquet"))
    src = str(tmp_path / "arrivals")
    first, second = raw.randomSplit([0.5, 0.5], seed=4)
    first.coalesce(1).write.parquet(os.path.join(src, "part0"))
    dim = stages.clean_municipios(spark, sf0001)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def run():
        stream = (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        return stream_region.stream_region_indicator(stream, dim, state, ckpt)

    partial = {r["Region"]: r["PrestadoresR"] for r in run().collect()}
    second.coalesce(1).write.parquet(os.path.join(src, "part1"))
    final = run()
    want = registry_jobs.region_indicator(spark, sf0001)
    assert _rows(final.collect()) == _rows(want.collect())
    assert sum(partial.values()) < sum(r["PrestadoresR"] for r in want.collect())


def _changes_by_brute_force(new_rows, old_rows, key, fields):
    """Per new row with a known key: is each field's value absent from the key's old values?"""
    seen = {}
    for r in old_rows:
        for f in fields:
            seen.setdefault((r[key], f), set()).add(r[f])
    out = {}
    for r in new_rows:
        if not any(o[key] == r[key] for o in old_rows):
            continue
        out[r["id"]] = tuple(r[f] not in seen[(r[key], f)] for f in fields)
    return out


def test_row_counts_read_whole_rows_once(spark, tmp_path):
    rows = [("a", "x"), ("a", "x"), ("b", "y"), (None, "z"), (None, "w")]
    spark.createDataFrame(rows, "k string, payload string").write.parquet(str(tmp_path / "rows"))
    for hot_rows in (1, 10):
        counted = row_count_within(spark.read.parquet(str(tmp_path / "rows")), ["k"], hot_rows=hot_rows)
        plan = counted._jdf.queryExecution().executedPlan().toString()
        assert plan.count("payload:string") == 1
        assert sorted((r["payload"], r["n"]) for r in counted.collect()) == [
            ("w", 2), ("x", 2), ("x", 2), ("y", 1), ("z", 2)]
