"""Shared intermediate tables of the registry jobs.

Each stage is written to the shared folder (``spark.checkpoint.dir``) the
first time a session needs it and read back afterwards, so a sequence of
jobs over the same inputs cleans and links them once, and a lost executor
re-reads files instead of recomputing the linkage.  A stage is keyed by
the input folder and the inputs' size and modification time, so a changed
input is never served from an older copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkstat.operators import clean, indicators, link
from linkstat.sources import registry
from linkstat.sources.sinks import work_path, write_table

_WRITTEN: dict[tuple, str] = {}

# Inputs each stage depends on.
_INPUTS = {
    "clean_municipios": ["municipios"],
    "clean_prestadores": ["prestadores"],
    "name_resolution": ["municipios", "prestadores"],
    "linked_base": ["municipios", "prestadores"],
    "municipality_table": ["municipios", "prestadores"],
    "municipality_segments": ["municipios", "prestadores"],
    "provider_file_lines": ["archivo_prestadores"],
    "provider_file_rows": ["archivo_prestadores"],
    "provider_file_rejects": ["archivo_prestadores"],
    "updated_registry": ["archivo_prestadores", "prestadores"],
    "deliveries_without_code": ["archivo_prestadores"],
    "linked_delivered_files": ["archivo_prestadores", "municipios"],
}


def _signature(spark: SparkSession, tables_dir: str, names: list[str]) -> tuple:
    """Path, size and modification time of every file of the tables, on any Hadoop file system."""
    sig = []
    for n in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(registry.table_path(tables_dir, n))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            sig.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(sig))


def staged(spark: SparkSession, tables_dir: str, stage: str,
           build: Callable[[], DataFrame]) -> DataFrame:
    """Return stage ``stage`` for ``tables_dir``, writing it on first use."""
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), stage,
           _signature(spark, tables_dir, _INPUTS.get(stage, [])))
    path = _WRITTEN.get(key)
    if path is None:
        path = work_path(spark, stage)
        write_table(build(), path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def clean_municipios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir, "clean_municipios",
                  lambda: clean.clean_municipios(registry.read_municipios(spark, tables_dir)))


def clean_prestadores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir, "clean_prestadores",
                  lambda: clean.clean_prestadores(registry.read_prestadores(spark, tables_dir)))


def name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct provider name pair with the registry pair it resolves to."""
    def build():
        facts = clean_prestadores(spark, tables_dir)
        dim = clean_municipios(spark, tables_dir)
        pairs = facts.select("depa_nombre", "muni_nombre").distinct()
        return link.resolve_pairs(pairs, dim)
    return staged(spark, tables_dir, "name_resolution", build)


def linked_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provider row linked to its municipality, with ``tCruce`` and ``no_sedes``."""
    def build():
        return link.link_records(clean_prestadores(spark, tables_dir),
                                 clean_municipios(spark, tables_dir),
                                 resolution=name_resolution(spark, tables_dir))
    return staged(spark, tables_dir, "linked_base", build)


def uncovered_municipios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link.uncovered_dimension(clean_municipios(spark, tables_dir),
                                    name_resolution(spark, tables_dir))


def municipality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir, "municipality_table",
                  lambda: indicators.municipality_table(linked_base(spark, tables_dir)))


def municipality_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir, "municipality_segments",
                  lambda: indicators.municipality_segments(municipality_table(spark, tables_dir)))
