"""Jobs about provider sites over time, their owners, and groups of similar municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstat.operators import models, sites
from linkstat.operators.indicators import PLACE_KEYS
from linkstat.plans import registry_jobs, stages


def coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with a licence in force at each year's end, and inhabitants per such site, by region."""
    return sites.coverage_by_year(stages.linked_base(spark, tables_dir),
                                  registry_jobs.municipality_provider_counts(spark, tables_dir))


def entity_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each municipality's sites are in the hands of few entities."""
    return sites.concentration(stages.linked_base(spark, tables_dir), PLACE_KEYS, "nits_nit")


def municipality_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four groups of municipalities of similar size, area, rurality and indicator."""
    return models.municipality_clusters(stages.municipality_table(spark, tables_dir), PLACE_KEYS)
