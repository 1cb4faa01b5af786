"""Jobs that clean, audit and link the registries and compute indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.operators import clean, indicators, link
from linkstat.plans import stages
from linkstat.sources import registry
from linkstat.sources.registry import PRESTADOR_COLUMNS

LINKED_COLUMNS = PRESTADOR_COLUMNS + link.DIMENSION_ATTRIBUTES + ["tCruce", "no_sedes"]


# --- cleaning -------------------------------------------------------------

def clean_municipios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality registry with canonical names, numbers and nulls (written)."""
    return stages.clean_municipios(spark, tables_dir)


def clean_prestadores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider registry decoded, canonicalised and recoded (written)."""
    return stages.clean_prestadores(spark, tables_dir)


def normalize_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary from every raw place name of both registries to its canonical form."""
    m = registry.read_municipios(spark, tables_dir)
    p = clean.decode_binary_columns(registry.read_prestadores(spark, tables_dir))
    raw = (m.select(F.col("Departamento").alias("crudo"))
           .unionByName(m.select(F.col("Municipio").alias("crudo")))
           .unionByName(p.select(F.col("depa_nombre").alias("crudo")))
           .unionByName(p.select(F.col("muni_nombre").alias("crudo"))))
    return clean.place_name_dictionary(raw)


# --- quality checks -------------------------------------------------------


# --- linkage --------------------------------------------------------------

def exact_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider rows whose cleaned name pair equals a registry pair, with its attributes."""
    matches = link.exact_matches(stages.clean_prestadores(spark, tables_dir),
                                 stages.clean_municipios(spark, tables_dir))
    return matches.select(*PRESTADOR_COLUMNS, *link.DIMENSION_ATTRIBUTES, "tCruce")


def unmatched_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned provider rows whose name pair matches no registry pair exactly."""
    return link.unmatched_rows(stages.clean_prestadores(spark, tables_dir),
                               stages.clean_municipios(spark, tables_dir))


def name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest registry pair of each unmatched provider pair (exact search)."""
    res = stages.name_resolution(spark, tables_dir).filter(F.col("tCruce") == "Distancia")
    return res.select("depa_nombre", "muni_nombre", F.col("to_dep").alias("Departamento"),
                      F.col("to_mun").alias("Municipio"), "distProm")


def approx_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest registry pair of each unmatched provider pair, one-stage search."""
    pairs = unmatched_providers(spark, tables_dir).select("depa_nombre", "muni_nombre").distinct()
    return link.name_crosswalk(pairs, stages.clean_municipios(spark, tables_dir), exact=False)


def name_candidate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unmatched provider name pair, how many registry pairs the exact search scores."""
    pairs = unmatched_providers(spark, tables_dir).select("depa_nombre", "muni_nombre").distinct()
    return link.candidate_counts(pairs, stages.clean_municipios(spark, tables_dir))


def repaired_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched provider rows with the crosswalk's names and the municipality attached."""
    linked = stages.linked_base(spark, tables_dir)
    return linked.filter(F.col("tCruce") == "Distancia").select(
        *PRESTADOR_COLUMNS, *link.DIMENSION_ATTRIBUTES, "tCruce")


def municipalities_without_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry municipalities no provider reached."""
    return stages.uncovered_municipios(spark, tables_dir)


def link_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provider site linked to a municipality, with sites per tax id (written)."""
    return stages.linked_base(spark, tables_dir).select(*LINKED_COLUMNS)


def link_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked rows, name pairs and rows without a municipality per linkage branch."""
    linked = stages.linked_base(spark, tables_dir)
    return linked.groupBy("tCruce").agg(
        F.count("*").alias("filas"),
        F.count_distinct(F.struct("depa_nombre", "muni_nombre")).alias("pares"),
        F.count_if(F.col("Depmun").isNull()).alias("sin_municipio"))


def sites_per_entity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked rows per number of sites of their tax id."""
    return stages.linked_base(spark, tables_dir).groupBy("no_sedes").agg(
        F.count("*").alias("n"))


# --- indicators -----------------------------------------------------------

def _muni_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.municipality_provider_counts(
        stages.linked_base(spark, tables_dir), stages.uncovered_municipios(spark, tables_dir))


def municipality_provider_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites and population per municipality, zero-provider municipalities included."""
    return _muni_rows(spark, tables_dir)


def region_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabitants per provider site by region, ranked ascending."""
    return indicators.region_indicator(_muni_rows(spark, tables_dir))


def department_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabitants per provider site by department, with its region's figures."""
    rows = _muni_rows(spark, tables_dir)
    return indicators.department_indicator(rows, indicators.region_indicator(rows))


def municipality_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked municipality: measures, counts by legal nature and the indicator."""
    t = stages.municipality_table(spark, tables_dir)
    return t.select(*indicators.PLACE_KEYS, "Poblacion", "Irural", "Superficie",
                    "naturaleza", "Prestadores", "Indicador")


def municipality_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality features plus class counts, size band and outlier flag."""
    return stages.municipality_segments(spark, tables_dir)


def band_quartile_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, range, upper fence and outlier count per size band."""
    return indicators.band_fences(stages.municipality_segments(spark, tables_dir), exact=True)


def approx_band_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and upper fence per size band."""
    table = stages.municipality_table(spark, tables_dir)
    banded = table.select("Indicador", indicators.size_band("Poblacion").alias("cat_tam"))
    return indicators.band_fences(banded, exact=False)


def region_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of the indicator by region."""
    return indicators.box_summary(stages.municipality_table(spark, tables_dir),
                                  "Region", "Indicador")


def band_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of the indicator by size band."""
    return indicators.box_summary(stages.municipality_segments(spark, tables_dir),
                                  "cat_tam", "Indicador", bounded_groups=True)


def top_indicator_per_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two municipalities with the most inhabitants per provider in each band."""
    return indicators.top_per_band(stages.municipality_segments(spark, tables_dir), 2)


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and outlier flag: municipality count and means to one decimal."""
    return indicators.segment_profile(stages.municipality_segments(spark, tables_dir))


def segment_means_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, flag and numeric variable: the rounded mean, long form."""
    return indicators.segment_means_long(stages.municipality_segments(spark, tables_dir))
