"""Grouped aggregates with R-like missing-value rules, and category maps."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from linkstat.sources.sinks import materialize

# Key under which a null category is counted.
NULL_CATEGORY = "NA"


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as one input is null (no silent skipping)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def strict_avg(c: str | Column) -> Column:
    """Mean that is null as soon as one input is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def distinct_count_with_null(c: str) -> Column:
    """Distinct values, a null counted as one value."""
    return F.count_distinct(F.struct(F.col(c)))


def single_value(c: str, label: str | None = None) -> Column:
    """The group's only value of ``c``; two different values (null included) fail the job."""
    col = F.col(c)
    conflict = ((F.min(col) != F.max(col))
                | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))))
    msg = f"{label or c} takes more than one value within a group"
    return F.when(conflict, F.raise_error(F.lit(msg))).otherwise(F.min(col))


def category_key(c: str) -> Column:
    """Map key of a category value; null becomes ``NA``."""
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_CATEGORY))


def category_values(df: DataFrame, c: str) -> list[str]:
    """Sorted distinct map keys of a category column (code-point order, ``NA`` last).

    For models, which take one regressor per value and so need the values on
    the driver; :func:`category_counts` counts without them.
    """
    keys = sorted(r["k"] for r in df.select(category_key(c).alias("k")).distinct().collect())
    return sorted(keys, key=lambda k: k == NULL_CATEGORY)


def category_counts(df: DataFrame, keys: list[str], maps: dict[str, str]) -> DataFrame:
    """Per group of ``keys``, a map from every value of a column in ``df`` to the group's rows with it.

    ``maps`` names the map of each column.  Values that a group lacks count
    0 and null counts under ``NA``.  ``df`` is read once: its rows are
    counted by group, column and value, and both the lists of values and the
    maps come from these counts, which are written.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("map"), category_key(c).alias("value"))
                                for c, name in maps.items()])).alias("_c")
    counts = materialize(
        df.select(*keys, pairs).groupBy(*keys, "_c").agg(F.count("*").alias("_n")), "category-counts")
    entry = F.struct("_c.value", "_n")
    present = counts.groupBy(*keys).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("_c.map") == name, entry))).alias(name)
        for name in maps.values()])
    values = {f"_{name}": counts.where(F.col("_c.map") == name).agg(
        F.array_sort(F.collect_set("_c.value"))).scalar() for name in maps.values()}
    return present.withColumns(values).select(*keys, *[F.map_from_arrays(f"_{name}", F.transform(
        f"_{name}", lambda v: F.coalesce(
            F.try_element_at(name, v), F.lit(0).cast("bigint")))).alias(name) for name in maps.values()])


# Counts of keys holding more rows than this are broadcast.  Their number is
# at most rows / HOT_KEY_ROWS, so the broadcast side has a proven bound.
HOT_KEY_ROWS = 1_000_000


def join_counts_back(df: DataFrame, counts: DataFrame, keys: list[str],
                     hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join per-key counts (keys renamed ``_k0..``) back to the rows, which are read and shuffled once.

    Keys with more than ``hot_rows`` rows are few, so their counts are
    broadcast first and their rows are dealt by all their values instead of
    being gathered into one partition.  The other rows meet their counts in a
    hash join, which sorts neither side.
    """
    renamed = [f"_k{i}" for i in range(len(keys))]
    count_col = [c for c in counts.columns if c not in renamed][0]

    def same_keys(prefix: str) -> Column:
        return reduce(and_, [F.col(k).eqNullSafe(F.col(f"{prefix}{i}")) for i, k in enumerate(keys)])

    hot = counts.filter(F.col(count_col) > hot_rows).select(
        *[F.col(r).alias(f"_hot{i}") for i, r in enumerate(renamed)], F.col(count_col).alias("_hot_n"))
    values = [f.name for f in df.schema if isinstance(f.dataType, AtomicType)]
    # Counts are dealt as 0; a hot row is dealt by an odd number and finds none.
    dealt = F.when(F.col("_hot_n").isNull(), F.lit(0)).otherwise(F.xxhash64(*values).bitwiseOR(F.lit(1)))
    rows = df.join(F.broadcast(hot), same_keys("_hot"), "left").withColumn("_dealt", dealt)
    others = counts.withColumnRenamed(count_col, "_n").withColumn("_part", F.lit(0).cast("bigint"))
    joined = rows.join(others.hint("shuffle_hash"), same_keys("_k") & (F.col("_dealt") == F.col("_part")), "left")
    n = F.coalesce("_hot_n", "_n")
    return joined.where(n.isNotNull()).select(*df.columns, n.alias(count_col))


def row_count_within(df: DataFrame, keys: list[str], name: str = "n",
                     hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Attach to every row the number of rows sharing ``keys`` (nulls equal).

    A grouped count (combined map-side) joined back, rather than a window
    that would put a hot key's rows in one task (see :func:`join_counts_back`).
    """
    renamed = [f"_k{i}" for i in range(len(keys))]
    counts = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.count("*").alias(name))
    return join_counts_back(df, counts, keys, hot_rows)
