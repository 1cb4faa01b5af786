"""Coverage indicators: inhabitants per provider at three geographic levels.

All tables here are aggregates of the linked base (one row per provider
site) or of the municipality registry, so they are small next to the facts
and every step is a ``groupBy`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstat.functions.numbers import ratio
from linkstat.operators.aggregate import (
    category_counts,
    distinct_count_with_null,
    single_value,
    strict_avg,
    strict_sum,
)
from linkstat.operators.quantiles import approx_quantiles, exact_quantiles

# Geographic keys of a municipality in the linked base.
PLACE_KEYS = ["Region", "depa_nombre", "muni_nombre", "Depmun"]

# Population size bands: right-closed (low, high] intervals and their labels.
SIZE_BANDS = [
    (-1.0, 50_000.0, "(0-50k]"),
    (50_000.0, 100_000.0, "(50k-100k]"),
    (100_000.0, 200_000.0, "(100k-200k]"),
    (200_000.0, 20_000_000.0, "200k+"),
]
OUTLIER = "Atípico"
NOT_OUTLIER = "No atípico"


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"):
    """Null-safe equi-join on same-named keys, keeping one copy of them."""
    r = right.select(*[F.col(k).alias(f"_j_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_j_{k}"])
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer"):
        out = out.select(*[F.coalesce(F.col(k), F.col(f"_j_{k}")).alias(k) for k in keys],
                         *[c for c in out.columns if c not in keys and not c.startswith("_j_")])
    return out.drop(*[f"_j_{k}" for k in keys])


def municipality_provider_counts(linked: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Municipality rows of the indicator: linked sites per municipality plus zeros.

    One row per distinct place keys and population in the linked base, with
    ``Prestadores`` = linked rows of the four place keys; then every
    uncovered registry row with 0.
    """
    per_pop = linked.groupBy(*PLACE_KEYS, "Poblacion").agg(F.count("*").alias("_c"))
    return municipality_rows(per_pop, uncovered)


def municipality_rows(per_pop: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Municipality rows from site counts per place keys and population (``_c``)."""
    # Groups of this window are one municipality's few population values.
    w = Window.partitionBy(*PLACE_KEYS)
    covered = per_pop.select(*PLACE_KEYS, "Poblacion",
                             F.sum("_c").over(w).cast("bigint").alias("Prestadores"))
    zeros = uncovered.select(
        "Region", F.col("Departamento").alias("depa_nombre"),
        F.col("Municipio").alias("muni_nombre"), "Depmun", "Poblacion",
        F.lit(0).cast("bigint").alias("Prestadores"))
    rows = covered.unionByName(zeros)
    return rows.withColumn("Indicador", ratio("Poblacion", "Prestadores"))


def region_indicator(muni_rows: DataFrame) -> DataFrame:
    """Inhabitants per provider by region, ranked ascending (``orden``)."""
    agg = muni_rows.groupBy("Region").agg(
        distinct_count_with_null("Depmun").alias("nMun"),
        F.sum("Prestadores").cast("bigint").alias("PrestadoresR"),
        strict_sum("Poblacion").alias("PoblacionR"))
    agg = agg.withColumn("IndicadorR", ratio("PoblacionR", "PrestadoresR"))
    # One row per region: a small table, ranked in one task.
    w = Window.orderBy(F.col("IndicadorR").asc_nulls_last(), F.col("Region").asc_nulls_last())
    return agg.withColumn("orden", F.row_number().over(w).cast("int"))


def department_indicator(muni_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Inhabitants per provider by department, next to its region's figures."""
    agg = muni_rows.groupBy("Region", "depa_nombre").agg(
        F.sum("Prestadores").cast("bigint").alias("PrestadoresD"),
        strict_sum("Poblacion").alias("PoblacionD"))
    agg = agg.withColumn("IndicadorD", ratio("PoblacionD", "PrestadoresD"))
    # No broadcast hint: the number of regions has no bound in the data, and
    # AQE turns this into a broadcast join once it has measured the region table.
    reg = regions.select("Region", "nMun", "PrestadoresR", "PoblacionR", "IndicadorR")
    out = _join_on(agg, reg, ["Region"], "left")
    w = Window.orderBy(F.col("Region").asc_nulls_last(), F.col("IndicadorD").asc_nulls_last(),
                       F.col("depa_nombre").asc_nulls_last())
    return out.withColumn("orden", F.row_number().over(w).cast("int")).select(
        "Region", "depa_nombre", "PrestadoresD", "PoblacionD", "IndicadorD",
        "nMun", "PrestadoresR", "PoblacionR", "IndicadorR", "orden")


def municipality_table(linked: DataFrame, with_classes: bool = True) -> DataFrame:
    """One row per linked municipality with measures, category maps and the indicator.

    ``naturaleza`` (and ``clase``) map every legal nature (provider class)
    found in the linked base to the municipality's count.  A municipality
    whose population, rurality or area is not single-valued fails the job.
    """
    t = linked.groupBy(*PLACE_KEYS).agg(
        single_value("Poblacion").alias("Poblacion"),
        single_value("Irural").alias("Irural"),
        single_value("Superficie").alias("Superficie"),
        F.count("*").alias("Prestadores"))
    maps = {"naju_nombre": "naturaleza"} | ({"clpr_nombre": "clase"} if with_classes else {})
    t = _join_on(t, category_counts(linked, PLACE_KEYS, maps), PLACE_KEYS)
    return t.withColumn("Indicador", ratio("Poblacion", "Prestadores"))


def size_band(c: str = "Poblacion", bands=SIZE_BANDS):
    """Label of the right-closed band holding the value; null outside every band."""
    col = F.col(c)
    expr = None
    for lo, hi, label in bands:
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _per_group(table: DataFrame, bounded: bool) -> DataFrame:
    """A per-group table about to be joined back to the rows of its groups.

    It is hinted for broadcast only when the caller knows the number of
    groups is bounded (the population bands are a fixed list); otherwise
    AQE decides from the table's measured size at run time.
    """
    return F.broadcast(table) if bounded else table


def flag_outliers(df: DataFrame, group: str, value: str, flag: str = "indOutlier",
                  bounded_groups: bool = False) -> DataFrame:
    """Flag values strictly above ``Q3 + 1.5 IQR`` of their group (no lower fence)."""
    q = exact_quantiles(df, [group], value, [0.25, 0.75], ["_q1", "_q3"])
    fence = q.select(group, (F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))).alias("_fence"))
    out = _join_on(df, _per_group(fence, bounded_groups), [group], "left")
    val = F.col(value)
    return out.withColumn(flag, F.when(val.isNull(), F.lit(None).cast("string"))
                          .when(val > F.col("_fence"), OUTLIER)
                          .otherwise(NOT_OUTLIER)).drop("_fence")


def municipality_segments(table: DataFrame) -> DataFrame:
    """Municipality table plus population band ``cat_tam`` and outlier flag."""
    banded = table.withColumn("cat_tam", size_band("Poblacion"))
    flagged = flag_outliers(banded, "cat_tam", "Indicador", bounded_groups=True)
    return flagged.select(*PLACE_KEYS, "Indicador", "Poblacion", "Irural", "Superficie",
                          "naturaleza", "clase", "cat_tam", "indOutlier")


def band_fences(segments: DataFrame, exact: bool = True) -> DataFrame:
    """Per band: n, quartiles, range, upper fence and (exact) count above it."""
    bands = segments.select("cat_tam").distinct()
    if exact:
        q = exact_quantiles(segments, ["cat_tam"], "Indicador", [0.25, 0.75], ["Q1", "Q3"])
    else:
        q = approx_quantiles(segments, ["cat_tam"], "Indicador", [0.25, 0.75], ["Q1", "Q3"])
    q = q.withColumn("IQR", F.col("Q3") - F.col("Q1")) \
         .withColumn("cerca", F.col("Q3") + 1.5 * F.col("IQR"))
    out = _join_on(bands, F.broadcast(q), ["cat_tam"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    if not exact:
        return out.select("cat_tam", "n", "Q1", "Q3", "IQR", "cerca")
    above = _join_on(segments.select("cat_tam", "Indicador"),
                     F.broadcast(q.select("cat_tam", "cerca")), ["cat_tam"], "left") \
        .groupBy("cat_tam").agg(F.count_if(F.col("Indicador") > F.col("cerca")).alias("atipicos"))
    return _join_on(out, above, ["cat_tam"], "left").select(
        "cat_tam", "n", "Q1", "Q3", "IQR", "cerca",
        F.coalesce("atipicos", F.lit(0)).cast("bigint").alias("atipicos"))


def box_summary(df: DataFrame, group: str, value: str,
                bounded_groups: bool = False) -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers and outliers on both sides."""
    q = exact_quantiles(df, [group], value, [0.25, 0.5, 0.75], ["q1", "mediana", "q3"])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    vals = df.select(group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    j = _join_on(vals, _per_group(q.select(group, "_lo", "_hi"), bounded_groups), [group])
    w = j.groupBy(group).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("bigote_inf"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("bigote_sup"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("atipicos"))
    return _join_on(q, w, [group]).select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "mediana", "q3",
        "bigote_inf", "bigote_sup", F.col("atipicos").cast("bigint").alias("atipicos"))


def top_per_band(segments: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` municipalities with the highest indicator in each band.

    ``row_number`` followed by a filter lets Spark insert a per-partition
    group limit before the shuffle, so each task forwards at most ``k``
    rows per band.
    """
    w = Window.partitionBy("cat_tam").orderBy(
        F.col("Indicador").desc_nulls_last(), F.col("Depmun").asc_nulls_last(),
        F.col("muni_nombre").asc_nulls_last())
    ranked = segments.withColumn("rango", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rango") <= k).select(
        "cat_tam", "rango", *PLACE_KEYS, "Indicador", "indOutlier")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Per band and outlier flag: municipality count and rounded means."""
    def m(c):
        return F.bround(strict_avg(c), 1).alias(c)

    segment = ["cat_tam", "indOutlier"]

    def map_means(col):
        means = segments.select(*segment, F.explode(col).alias("_k", "_v")).groupBy(
            *segment, "_k").agg(F.bround(F.avg("_v"), 1).alias("_v"))
        return means.groupBy(*segment).agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("_k", "_v")))).alias(col))

    out = segments.groupBy(*segment).agg(
        F.count("*").alias("no_municipios"),
        m("Indicador"), m("Poblacion"), m("Irural"), m("Superficie"))
    for col in ("naturaleza", "clase"):
        out = _join_on(out, map_means(col), segment, "left")
    return out


def segment_means_long(segments: DataFrame) -> DataFrame:
    """Per band, flag and numeric variable, the rounded mean in long form."""
    measures = segments.select(
        "cat_tam", "indOutlier",
        F.explode(F.create_map(F.lit("Indicador"), F.col("Indicador"),
                               F.lit("Poblacion"), F.col("Poblacion"),
                               F.lit("Irural"), F.col("Irural"),
                               F.lit("Superficie"), F.col("Superficie")))
        .alias("Variable", "Valor"))
    counts = segments.select(
        "cat_tam", "indOutlier",
        F.explode(F.col("naturaleza").cast("map<string,double>"))
        .alias("Variable", "Valor"))
    classes = segments.select(
        "cat_tam", "indOutlier",
        F.explode(F.col("clase").cast("map<string,double>")).alias("Variable", "Valor"))
    long = measures.unionByName(counts).unionByName(classes)
    return long.groupBy("cat_tam", "indOutlier", "Variable").agg(
        F.bround(strict_avg("Valor"), 1).alias("Media"))
