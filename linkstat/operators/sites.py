"""Provider sites over time and by owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstat.functions.numbers import ratio

# Written forms of a date in the registry and the pattern that reads each.
DATE_FORMS = {
    r"^\d{4}-\d{2}-\d{2}$": "yyyy-MM-dd",
    r"^\d{2}/\d{2}/\d{4}$": "dd/MM/yyyy",
    r"^\d{8}$": "yyyyMMdd",
}


def parse_date(c: str) -> Column:
    """The date that a text states in one of ``DATE_FORMS``; null if the calendar lacks it."""
    return F.coalesce(*[F.when(F.col(c).rlike(form), F.try_to_date(c, pattern))
                        for form, pattern in DATE_FORMS.items()])


def coverage_by_year(linked: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Sites in force on 31 December of each year, by region.

    A licence runs from filing to expiry, both days included; a row with an
    unreadable date or an expiry before its filing is never in force.  Sites
    are counted by region and span of years before the spans are unfolded, so
    only that small table grows with the number of years.
    """
    dated = linked.select("Region", "Poblacion", parse_date("fecha_radicacion").alias("filed"),
                          parse_date("fecha_vencimiento").alias("expires")).where("filed <= expires")
    last_day = F.make_date(F.year("expires"), F.lit(12), F.lit(31))
    spans = dated.groupBy(
        "Region", F.year("filed").alias("first"),
        F.when(F.col("expires") == last_day, F.year("expires")).otherwise(F.year("expires") - 1)
        .alias("last")).agg(F.count("*").alias("n"), F.count("Poblacion").alias("n_pop"))
    years = spans.agg(F.min("first").alias("lo"), F.max("first").alias("hi"))
    in_force = (spans.withColumn("last", F.least("last", years.select("hi").scalar()))
                .where("first <= last")
                .select(F.col("Region").alias("_region"), "n", "n_pop",
                        F.explode(F.sequence("first", "last")).alias("_year"))
                .groupBy("_region", "_year").agg(F.sum("n").alias("n"), F.sum("n_pop").alias("n_pop")))
    grid = municipalities.groupBy("Region").agg(F.sum("Poblacion").alias("Poblacion")).select(
        "Region", "Poblacion", F.explode(F.sequence(
            years.select("lo").scalar(), years.select("hi").scalar())).alias("anio"))
    joined = grid.join(in_force, F.col("Region").eqNullSafe(F.col("_region"))
                       & (F.col("anio") == F.col("_year")), "left")
    return joined.select(
        "Region", "anio", F.coalesce("n", F.lit(0)).cast("bigint").alias("vigentes"),
        F.coalesce("n_pop", F.lit(0)).cast("bigint").alias("con_poblacion"), "Poblacion",
    ).withColumn("Indicador", ratio("Poblacion", "con_poblacion"))


def concentration(linked: DataFrame, place: list[str], entity: str) -> DataFrame:
    """Largest entity, its share of the sites and the sum of squared shares, per place.

    Sites are counted per place and entity first, so a large network is one
    row per place.  Sites without an entity count for the place only.
    """
    n, known = F.col("n"), F.col(entity).isNotNull()
    per_entity = linked.groupBy(*place, entity).agg(F.count("*").alias("n"))
    largest = F.min(F.when(known, F.struct((-n).alias("minus_n"), F.col(entity).alias("id"))))
    owned = F.sum(F.when(known, n))
    return per_entity.groupBy(*place).agg(
        F.sum("n").alias("Prestadores"),
        F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).cast("bigint").alias("sin_nit"),
        F.count(entity).alias("entidades"),
        largest["id"].alias("mayor_nit"),
        (-largest["minus_n"] / owned).alias("mayor_cuota"),
        (F.sum(F.when(known, n.cast("double") * n)) / (owned.cast("double") * owned)).alias("hhi"))


def apply_deliveries(registry: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Registry rows with every delivered site's latest row in place of its old ones.

    ``delivered`` has the registry's columns, ``archivo`` and ``linea``; the
    row of the greatest file name, then line, counts.  ``origen`` tells
    replaced (``Actualizado``), added (``Nuevo``) and untouched (``Registro``)
    rows apart.  Rows without a key change nothing.
    """
    columns = registry.columns
    latest = (delivered.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.max_by(F.struct(*columns, "archivo", "linea"), F.struct("archivo", "linea"))
                   .alias("row")))
    known = registry.select(F.col(key).alias("_known")).where("_known IS NOT NULL").distinct()
    arrived = latest.join(known, F.col("_key") == F.col("_known"), "left").select(
        *[F.col("row")[c].alias(c) for c in columns],
        F.when(F.col("_known").isNull(), "Nuevo").otherwise("Actualizado").alias("origen"),
        "row.archivo", "row.linea")
    kept = registry.join(latest.select("_key"), F.col(key) == F.col("_key"), "left_anti").select(
        *columns, F.lit("Registro").alias("origen"), F.lit(None).cast("string").alias("archivo"),
        F.lit(None).cast("bigint").alias("linea"))
    return kept.unionByName(arrived)
