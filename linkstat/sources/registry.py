"""Scans of the staged registries.

The staging store keeps every column as text (names of the provider
registry as raw bytes), so no type is inferred: codes such as ``05001``
keep their leading zero.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The eight municipality columns, in staged order.
MUNICIPIO_COLUMNS = [
    "Departamento", "Dep", "Municipio", "Depmun",
    "Superficie", "Poblacion", "Irural", "Region",
]
# The twelve provider columns the analysis uses, in staged order.
PRESTADOR_COLUMNS = [
    "depa_nombre", "muni_nombre", "codigo_habilitacion", "nits_nit",
    "razon_social", "clpr_nombre", "nivel", "caracter",
    "fecha_radicacion", "fecha_vencimiento", "clase_persona", "naju_nombre",
]
# Provider columns staged as Latin-1 bytes.
PRESTADOR_BINARY_COLUMNS = [
    "depa_nombre", "muni_nombre", "razon_social", "clpr_nombre", "naju_nombre",
]


def table_path(tables_dir: str, name: str) -> str:
    """Location of staged table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a staged table whole, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_municipios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality registry as staged (all text)."""
    return read_table(spark, tables_dir, "municipios", MUNICIPIO_COLUMNS)


def read_prestadores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider registry as staged, projected to the twelve analysed columns."""
    return read_table(spark, tables_dir, "prestadores", PRESTADOR_COLUMNS)
