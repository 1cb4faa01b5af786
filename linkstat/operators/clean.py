"""Cleaning of the two registries.

Each cleaner is one ``select`` of native expressions, so a registry is
cleaned in a single pass that Spark fuses with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from linkstat.functions.numbers import parse_number
from linkstat.functions.text import blank_to_null, decode_latin1, normalize_name, recode_values

# City names that providers type in the department column, mapped to
# their department (values are already in canonical form).
CITY_TO_DEPARTMENT = {
    "Cali": "Valle Del Cauca",
    "Buenaventura": "Valle Del Cauca",
    "Barranquilla": "Atlantico",
    "Santa Marta": "Magdalena",
    "Cartagena": "Bolivar",
}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn ``''`` into null in every string column, in one projection."""
    return df.select(*[
        blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields])


def clean_municipios(raw: DataFrame) -> DataFrame:
    """Canonical names, numeric measures and nulls for blanks.

    ``Superficie`` uses a decimal comma; ``Poblacion`` and ``Irural`` are
    plain numbers.  ``Dep``, ``Depmun`` and ``Region`` are kept as text.
    """
    typed = raw.select(
        normalize_name("Departamento").alias("Departamento"),
        F.col("Dep"),
        normalize_name("Municipio").alias("Municipio"),
        F.col("Depmun"),
        parse_number("Superficie", decimal_comma=True).alias("Superficie"),
        parse_number("Poblacion").alias("Poblacion"),
        parse_number("Irural").alias("Irural"),
        F.col("Region"),
    )
    return blanks_to_null(typed)


def decode_binary_columns(df: DataFrame) -> DataFrame:
    """Decode every binary column as Latin-1, keeping column order."""
    return df.select(*[
        decode_latin1(f.name).alias(f.name) if isinstance(f.dataType, BinaryType)
        else F.col(f.name)
        for f in df.schema.fields])


def clean_prestadores(raw: DataFrame,
                      aliases: Mapping[str, str] = CITY_TO_DEPARTMENT,
                      name_columns: tuple[str, str] = ("depa_nombre", "muni_nombre")) -> DataFrame:
    """Decode Latin-1 names, canonicalise place names, blanks to null, recode cities.

    The order matters: normalisation first, then blanks (a name made only
    of stripped characters becomes null), then the whole-value recoding of
    the department column.
    """
    decoded = decode_binary_columns(raw)
    dep, mun = name_columns
    normalized = decoded.select(*[
        normalize_name(c).alias(c) if c in (dep, mun) else F.col(c) for c in decoded.columns])
    nulled = blanks_to_null(normalized)
    return nulled.withColumn(dep, recode_values(dep, aliases))


def place_name_dictionary(names: DataFrame, column: str = "crudo") -> DataFrame:
    """Distinct raw names with their canonical form (``limpio``, null when empty)."""
    distinct = names.select(F.col(column).alias("crudo")).distinct()
    return distinct.select("crudo", blank_to_null(normalize_name("crudo")).alias("limpio"))
