"""Loading delivered registry files into the staged tables that the other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.sources import registry
from linkstat.sources.delimited import load_staged
from linkstat.sources.sinks import write_table


def stage_registry_files(spark: SparkSession, municipios: str, prestadores: str,
                         tables_dir: str) -> DataFrame:
    """Write the two delivered files as staged tables in ``tables_dir``.

    ``municipios`` and ``prestadores`` are files, or folders of files, with a
    header.  Returns one row per table and column, read from the written
    tables: rows, empty values and total bytes.
    """
    deliveries = {"municipios": (municipios, registry.MUNICIPIO_COLUMNS, []),
                  "prestadores": (prestadores, registry.PRESTADOR_COLUMNS,
                                  registry.PRESTADOR_BINARY_COLUMNS)}
    for name, (path, columns, binary) in deliveries.items():
        write_table(load_staged(spark, path, columns, binary), registry.table_path(tables_dir, name))
    return reduce(DataFrame.unionByName, [
        column_sizes(registry.read_table(spark, tables_dir, name), name) for name in deliveries])


def column_sizes(table: DataFrame, name: str) -> DataFrame:
    """Rows, empty values and total bytes of each column, in one pass."""
    return table.agg(F.array(*[F.struct(
        F.lit(name).alias("tabla"), F.lit(c).alias("columna"), F.count("*").alias("filas"),
        F.count_if(F.octet_length(c) == 0).alias("vacios"),
        F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("bigint").alias("octetos"))
        for c in table.columns]).alias("sizes")).select(F.inline("sizes"))
