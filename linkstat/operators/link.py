"""Record linkage of facts to a dimension by name pair.

The linkage resolves *distinct* fact name pairs first and joins the
resolution back to the facts once, so the fuzzy search never sees the fact
rows and a hot name pair costs one row in the search.

Nearest pair search
-------------------
A fact pair ``(a_dep, a_mun)`` takes the dimension pair with the smallest
``score = (D(a_dep, b_dep) + D(a_mun, b_mun)) / 2``, where ``D`` is the
Jaccard distance between the sets of distinct characters.  Only the sets
matter, so both sides are searched as distinct pairs of sets, and the
dimension pair with the smallest key stands for all pairs of equal sets.

No pair scores less than half the distance ``d_min`` of the nearest department.

* Fact pairs within a small margin of that (``SCORE_BOUNDS``) are settled first,
  by signatures.  Within a margin ``m`` a pair of department ``B`` needs a
  municipality distance of at most ``t = 2m + d_min - D(a_dep, B)``.  Such sets lack
  at most ``t |A|`` and ``t |B|`` of their characters in the other, so any ``k``
  rarest characters that they share lie among the ``t |A| + k`` rarest of ``A`` and
  the ``t |B| + k`` rarest of ``B``.  Every ``k`` characters from there, with the
  department, are a key of an equi-join that few unrelated names share.
* The others are compared with all names of their nearest departments, as bit
  masks in numpy.  The score found there bounds the search: only departments nearer
  than twice that score can hold a better pair, and only these are compared next.
  Comparisons are dealt in blocks of bounded size, whatever a department's size,
  and only the nearest names leave a block.

Names that share no character with the searched one all score alike, so the
first name of the nearest departments stands for them.  Near departments are found by a
set-similarity join: sets with ``J(A, B) >= 1 - t`` have similar sizes and share
at least ``o`` characters, hence one among the ``|A| - o + 1`` rarest of ``A`` and
the ``|B| - o + 1`` rarest of ``B``.  Departments that must share two characters
meet on two at once (among one more of the rarest), as single letters are common.

Ties are broken after rounding the score to 12 places, by the smallest
dimension key (``Depmun``), then by the names.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstat.functions.text import char_set
from linkstat.operators.aggregate import HOT_KEY_ROWS, join_counts_back
from linkstat.sources.sinks import materialize

# Slack added to score bounds, so that pairs tied after rounding to 12
# places are always candidates.
TIE_SLACK = 1e-9
# Precision at which two scores count as tied.
TIE_DIGITS = 12
# How far above the least possible score signatures look, in turn.  Wider
# margins need so many signatures that comparing whole departments is cheaper.
SCORE_BOUNDS = (0.0, 0.075)
# Larger character sets would have too many signatures and are compared.
SIGNED_SIZE = 24
# Most fact pairs and department names that one block compares.
BLOCK_SIZES = (2_048, 16_384)
# Comparisons held in memory at once.
COMPARED_AT_ONCE = 1_000_000
# How far beyond the nearest department the approximate search looks.
APPROXIMATE_REACH = 0.3

# Largest name-pair resolution joined to the facts by broadcast.  A row is
# the two name pairs, the branch, the distance and six attributes, about
# 150 bytes, so the broadcast stays under about 40 MB per executor.
MAX_BROADCAST_PAIRS = 250_000

# Dimension attributes attached to each linked fact row.
DIMENSION_ATTRIBUTES = ["Dep", "Depmun", "Superficie", "Poblacion", "Irural", "Region"]


# ---------------------------------------------------------------------------
# Nearest pair search
# ---------------------------------------------------------------------------

_QUERY = ["ls_dep", "ls_mun"]


def _set_key(name: str) -> Column:
    """A name's distinct characters as one sorted string."""
    return F.array_join(F.array_sort(char_set(name)), "")


def _characters(set_key: str) -> Column:
    """Characters of a set; the empty set holds one empty character."""
    chars = char_set(set_key)
    return F.when(F.size(chars) == 0, F.array(F.lit(""))).otherwise(chars)


def _set_size(set_key: str) -> Column:
    return F.greatest(F.length(set_key), F.lit(1))


def _set_distance(a: str, b: str) -> Column:
    """Jaccard distance of two sets given as strings of distinct characters."""
    shared = F.length(a) - F.length(F.call_function("translate", F.col(a), F.col(b), F.lit("")))
    union = F.length(a) + F.length(b) - shared
    return F.when(F.col(a) == F.col(b), 0.0).otherwise(1.0 - F.try_divide(shared, union))


def _dimension_sets(right: DataFrame) -> DataFrame:
    """Distinct pairs of character sets with the dimension pair that wins their ties."""
    first = F.struct(F.col("r_key").isNull().alias("key_missing"), F.col("r_key").alias("key"),
                     F.col("r_dep").alias("dep"), F.col("r_mun").alias("mun"))
    return (right.groupBy(_set_key("r_dep").alias("rs_dep"), _set_key("r_mun").alias("rs_mun"))
            .agg(F.min(first).alias("first")))


def _ranked_characters(sets: DataFrame, set_key: str, freq: DataFrame) -> DataFrame:
    """Characters ``ch`` of each distinct set with their ``place``, rarest in the dimension first.

    ``freq`` has one row per distinct character, a number that the alphabet
    bounds, so it is broadcast.
    """
    w = Window.partitionBy(set_key).orderBy(F.coalesce("freq", F.lit(0)), "ch")
    return (sets.select(set_key).distinct().select(set_key, F.explode(_characters(set_key)).alias("ch"))
            .join(F.broadcast(freq), "ch", "left")
            .select(set_key, "ch", F.row_number().over(w).alias("place")))


def _with_pairs(ranked: DataFrame, set_key: str) -> DataFrame:
    """Ranked characters, and every two characters of a set with the place of the commoner one."""
    second = ranked.select(F.col(set_key).alias("_set"), F.col("ch").alias("_ch"), F.col("place").alias("_place"))
    pairs = ranked.join(second, (F.col(set_key) == F.col("_set")) & (F.col("place") < F.col("_place")))
    return ranked.unionByName(pairs.select(set_key, F.concat("ch", "_ch").alias("ch"), F.col("_place").alias("place")))


def _character_index(dimension: DataFrame, set_key: str, characters: DataFrame) -> DataFrame:
    """Every row of ``dimension`` under the size and the ``characters`` of its set."""
    return (dimension.join(characters, set_key)
            .withColumn("size", _set_size(set_key)).withColumnRenamed("place", "r_place"))


def _similar_sets(queries: DataFrame, query: str, characters: DataFrame, index: DataFrame,
                  longest: int, within: tuple[str, ...] = (), together: int = 1) -> DataFrame:
    """Rows of ``index`` whose set can lie within distance ``t`` of the set in ``query``.

    ``within`` names further columns that must be equal.  ``longest`` is the
    size of the largest set in the index.  With ``together=2``, sets that
    must share two characters meet on two at once.
    """
    size = _set_size(query)
    similarity = F.greatest(1.0 - F.col("t"), F.lit(0.0))
    # ``least`` skips the null quotient of similarity 0: every size qualifies.
    sizes = queries.withColumn("similarity", similarity).withColumn("size", F.explode(F.sequence(
        F.greatest(F.ceil(F.col("similarity") * size - TIE_SLACK), F.lit(1)).cast("int"),
        F.greatest(F.least(F.floor(F.try_divide(size, F.col("similarity")) + TIE_SLACK), F.lit(longest)),
                   F.ceil(F.col("similarity") * size - TIE_SLACK), F.lit(1)).cast("int"))))
    common = F.ceil(F.col("similarity") / (1.0 + F.col("similarity")) * (size + F.col("size")) - TIE_SLACK)
    at_once = F.least(F.greatest("common", F.lit(1)), F.lit(together))
    probes = (sizes.withColumn("common", F.greatest(common, F.lit(1)))
              .join(characters, query).where(F.greatest(F.length("ch"), F.lit(1)) == at_once)
              .where(F.col("place") <= size - F.col("common") + at_once)
              .drop("t", "similarity", "place"))
    return (probes.join(index, [*within, "size", "ch"])
            .where(F.col("r_place") <= F.col("size") - F.col("common") + at_once))


class _Departments:
    """An index of department names, to find those near the departments of fact pairs."""

    def __init__(self, queries: DataFrame, dimension: DataFrame):
        names = self.names = dimension.select("rs_dep").distinct()
        freq = (names.select(F.explode(_characters("rs_dep")).alias("ch"))
                .groupBy("ch").agg(F.count("*").alias("freq")))
        self.index = materialize(_character_index(names, "rs_dep", _with_pairs(
            _ranked_characters(names, "rs_dep", freq), "rs_dep")), "search_department_index")
        self.characters = materialize(_with_pairs(
            _ranked_characters(queries, "ls_dep", freq), "ls_dep"), "search_department_characters")
        self.longest = self.index.agg(F.max("size")).first()[0] or 1

    def _within(self, limits: DataFrame) -> DataFrame:
        """``ls_dep, rs_dep, d`` for every department at distance ``d <= t`` of ``ls_dep``."""
        found = _similar_sets(limits.select("ls_dep", "t"), "ls_dep", self.characters, self.index,
                              self.longest, together=2)
        return (found.select("ls_dep", "rs_dep").distinct().join(limits, "ls_dep")
                .withColumn("d", _set_distance("ls_dep", "rs_dep")).where("d <= t").drop("t"))

    def within(self, limits: DataFrame) -> DataFrame:
        """Like ``_within`` for any ``t``: from 1 on, departments without a common character count too."""
        far = (limits.where(F.col("t") >= 1.0 - TIE_SLACK).select("ls_dep").crossJoin(self.names)
               .withColumn("d", _set_distance("ls_dep", "rs_dep")))
        return self._within(limits.where(F.col("t") < 1.0 - TIE_SLACK)).select("ls_dep", "rs_dep", "d").unionByName(far)

    def near(self, pairs: DataFrame, limit: float) -> DataFrame:
        """``ls_dep, rs_dep, d`` for every department at distance ``d <= limit`` of those of ``pairs``."""
        return self._within(pairs.select("ls_dep").distinct().withColumn("t", F.lit(limit)))

    def nearest(self, pairs: DataFrame) -> DataFrame:
        """``ls_dep, d_min``: the distance of the nearest department, 1 without a common character."""
        names = pairs.select("ls_dep").distinct()
        close = materialize(self.near(names, 0.3).groupBy("ls_dep").agg(F.min("d").alias("d_min")),
                            "search_departments_close")
        others = names.join(close, "ls_dep", "left_anti")
        far = self.near(others, 1.0 - TIE_SLACK).groupBy("ls_dep").agg(F.min("d").alias("d_min"))
        return materialize(close.unionByName(others.join(far, "ls_dep", "left").select(
            "ls_dep", F.coalesce("d_min", F.lit(1.0)).alias("d_min"))), "search_departments_nearest")

    def around(self, nearest: DataFrame, margin: float) -> DataFrame:
        """``ls_dep, rs_dep, d, d_min`` for every department at most ``margin`` beyond the nearest."""
        limit = F.least(F.col("d_min") + margin + TIE_SLACK, F.lit(1.0 - TIE_SLACK))
        return materialize(self._within(nearest.withColumn("t", limit)), "search_departments")


def _best(candidates: DataFrame) -> DataFrame:
    """Best candidate per fact pair, with the tie-break order of the module."""
    score = (_set_distance("ls_dep", "rs_dep") + _set_distance("ls_mun", "rs_mun")) / 2.0
    return (candidates.withColumn("score", score).groupBy(*_QUERY)
            .agg(F.min(F.struct(F.round("score", TIE_DIGITS).alias("rounded"), "first", "score"))
                 .alias("best")))


def _bit_mask(set_key: str) -> Column:
    """A bit for each character of a set; a few characters share one."""
    return F.aggregate(char_set(set_key), F.lit(0).cast("bigint"), lambda mask, ch: mask.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(ch) % 64)))


def _may_be_within(t: str) -> Column:
    """Whether the municipality sets can be at most ``t`` apart: differing bits are differing characters."""
    differing = F.bit_count(F.col("l_mask").bitwiseXOR(F.col("r_mask")))
    return 2 * differing <= F.col(t) * (F.length("ls_mun") + F.length("rs_mun") + differing) + TIE_SLACK


def _signatures(sets: DataFrame, set_key: str, t: Column, rarest_first: str, length: int,
                positions: DataFrame) -> DataFrame:
    """Rows of ``sets`` under every signature of their set for distance ``t``.

    Characters that all sets have in common fill up those that share fewer
    than ``length``.
    """
    others = F.call_function("translate", F.lit(rarest_first), F.col(set_key), F.lit(""))
    ordered = F.concat(F.call_function("translate", F.lit(rarest_first), others, F.lit("")),
                       F.lit("0123456789"[:length]))
    deepest = F.floor(F.length(set_key) * t + TIE_SLACK) + length
    signature = F.xxhash64("rs_dep", *[F.substring("_ordered", F.col(f"p{i}"), F.lit(1))
                                       for i in range(length)])
    return (sets.withColumn("_ordered", ordered).withColumn("_deepest", deepest)
            .join(F.broadcast(positions), F.col(f"p{length - 1}") <= F.col("_deepest"))
            .withColumn("signature", signature)
            .drop("_ordered", "_deepest", *[f"p{i}" for i in range(length)]))


def _by_signature(targets: DataFrame, dimension: DataFrame, margin: float, rarest_first: str,
                  longest: int) -> DataFrame:
    """Candidates of ``targets`` (fact pairs, ``rs_dep``, ``t <= margin``) that share a signature."""
    # Wider margins take more characters into account, so shorter signatures keep their number low.
    length = max(3, round(8 - 14 * margin))
    indexed = min(longest, int(SIGNED_SIZE / (1.0 - margin)) + 1)
    deepest = int(max(indexed, SIGNED_SIZE) * margin + TIE_SLACK) + length
    positions = dimension.sparkSession.createDataFrame(
        list(combinations(range(1, deepest + 1), length)), ", ".join(f"p{i} int" for i in range(length)))
    index = _signatures(dimension.where(F.length("rs_mun") <= indexed), "rs_mun", F.lit(margin),
                        rarest_first, length, positions).withColumnRenamed("rs_dep", "_dep")
    asked = _signatures(targets, "ls_mun", F.col("t"), rarest_first, length, positions)
    return (asked.join(index, "signature").where((F.col("rs_dep") == F.col("_dep")) & _may_be_within("t"))
            .select(*_QUERY, "rs_dep", "rs_mun", "first"))


def _masks(sets: pd.Series, sizes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """A row of 64-bit words per set, with a bit for each of its characters in the sorted ``alphabet``.

    One more bit stands for the empty character that the empty set holds.
    """
    characters = np.array(sets.tolist(), dtype=str).view(np.uint32).reshape(len(sets), -1)
    masks = np.zeros((len(sets), len(alphabet) // 64 + 1), np.uint64)

    def mark(rows: np.ndarray, bits: np.ndarray) -> None:
        masks[rows, bits // 64] |= np.uint64(1) << (bits % 64).astype(np.uint64)

    empty = np.flatnonzero(sizes == 0)
    mark(empty, np.full(len(empty), len(alphabet)))
    for i, column in enumerate(characters.T):
        bits = np.searchsorted(alphabet, column)
        known = np.append(alphabet, 0)[bits] == column
        rows = np.flatnonzero(known & (bits < len(alphabet)) & (i < sizes))
        mark(rows, bits[rows])
    return masks


def _nearest_names(asked: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
    """The names nearest to each asked one, all ties, if they share a character and are within ``t``."""
    found = []
    if len(asked) and len(names):
        alphabet = np.array(sorted({ord(ch) for ch in "".join(names["rs_mun"])}), np.uint32)
        l_size, r_size = (sets.str.len().to_numpy() for sets in (asked["ls_mun"], names["rs_mun"]))
        left, right = _masks(asked["ls_mun"], l_size, alphabet), _masks(names["rs_mun"], r_size, alphabet)
        l_size, r_size = np.maximum(l_size, 1), np.maximum(r_size, 1)
        least = np.maximum(1.0 - asked["t"].to_numpy() - TIE_SLACK, TIE_SLACK)
        step = max(1, COMPARED_AT_ONCE // len(names))
        for start in range(0, len(asked), step):
            rows = slice(start, start + step)
            shared = sum(np.bitwise_count(left[rows, w, None] & right[None, :, w]).astype(np.int32)
                         for w in range(left.shape[1]))
            similarity = shared / (l_size[rows, None] + r_size - shared)
            best = np.maximum(similarity.max(axis=1) - TIE_SLACK, least[rows])
            row, name = np.nonzero(similarity >= best[:, None])
            found.append((row + start, name))
    row, name = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
    return pd.DataFrame({c: asked[c].to_numpy()[row] for c in _QUERY}
                        | {c: names[c].to_numpy()[name] for c in ("rs_dep", "rs_mun")})


def _by_comparison(targets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Candidates of ``targets`` (fact pairs, ``rs_dep``, ``t``): the nearest names of the department.

    A department's fact pairs and names are each dealt into parts, and every
    two parts meet in a block of their own.
    """
    most_asked, most_names = BLOCK_SIZES
    names = dimension.select("rs_dep", "rs_mun")
    parts = (targets.groupBy("rs_dep").agg(F.ceil(F.count("*") / most_asked).cast("int").alias("rows"))
             .join(names.groupBy("rs_dep").agg(F.ceil(F.count("*") / most_names).cast("int").alias("columns")),
                   "rs_dep"))

    def dealt(df: DataFrame, own: str, other: str, key: list[str]) -> DataFrame:
        return df.join(parts, "rs_dep").withColumns({
            own: F.pmod(F.xxhash64(*key), F.col(own)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})

    # Much work comes from few bytes: a fixed number of partitions keeps the blocks apart.
    block = ["rs_dep", "rows", "columns"]
    tasks = 4 * dimension.sparkSession.sparkContext.defaultParallelism
    asked = dealt(targets.select(*_QUERY, "rs_dep", "t"), "rows", "columns", _QUERY).repartition(tasks, *block)
    met = dealt(names, "columns", "rows", ["rs_mun"]).repartition(tasks, *block)
    nearest = asked.groupBy(*block).cogroup(met.groupBy(*block)).applyInPandas(
        _nearest_names, "ls_dep string, ls_mun string, rs_dep string, rs_mun string")
    return nearest.join(dimension.select("rs_dep", "rs_mun", "first"), ["rs_dep", "rs_mun"]).select(
        *_QUERY, "rs_dep", "rs_mun", "first")


def _first_names(pending: DataFrame, nearest: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each fact pair, the first name of its ``nearest`` departments."""
    def first(*columns: str) -> Column:
        return F.min_by(F.struct(*columns, "first"), "first").alias("f")

    names = dimension.groupBy("rs_dep").agg(first("rs_mun")).select("rs_dep", "f.*")
    per_department = nearest.join(names, "rs_dep").groupBy("ls_dep").agg(first("rs_dep", "rs_mun"))
    return pending.join(per_department, "ls_dep").select(*_QUERY, "f.*")


def nearest_pairs(left: DataFrame, right: DataFrame, bounds: tuple[float, ...] = SCORE_BOUNDS,
                  exact: bool = True, scored: list | None = None) -> DataFrame:
    """Nearest dimension pair for every fact pair, by mean Jaccard distance.

    ``left`` has distinct non-null ``l_dep, l_mun``; ``right`` has distinct
    non-null ``r_dep, r_mun`` and the tie-break key ``r_key``.  Returns
    ``l_dep, l_mun, r_dep, r_mun, score`` with one row per fact pair; with an
    empty ``right`` the last three are null.  ``bounds`` (each below one half)
    steer the cost, not the result.  With ``exact=False`` departments far
    beyond the nearest one are left out; the score is still true.
    When ``scored`` is a list, the candidate frames that the search scores
    (``ls_dep, ls_mun, rs_dep, rs_mun``: sets as sorted strings) are appended.
    """
    def best(candidates: DataFrame) -> DataFrame:
        if scored is not None:
            scored.append(candidates.select(*_QUERY, "rs_dep", "rs_mun"))
        return _best(candidates)

    # Every pass reads these tables: written once, they are neither derived
    # again nor lost with an executor.
    names = materialize(left.select("l_dep", "l_mun", _set_key("l_dep").alias("ls_dep"),
                                    _set_key("l_mun").alias("ls_mun")), "search_names")
    dimension = materialize(_dimension_sets(right).withColumn("r_mask", _bit_mask("rs_mun")), "search_dimension")
    alphabet = dimension.select(F.explode(char_set("rs_mun")).alias("ch")).groupBy("ch").agg(
        F.struct(F.count("*"), "ch").alias("c"))
    rarest_first = alphabet.agg(F.array_join(F.array_sort(F.collect_list("c"))["ch"], "")).first()[0]
    longest = dimension.agg(F.max(F.length("rs_mun"))).first()[0] or 0
    departments = _Departments(names, dimension)
    nearest = departments.nearest(names)
    pending = materialize(names.select(*_QUERY).distinct().join(nearest, "ls_dep")
                          .withColumn("l_mask", _bit_mask("ls_mun")), "search_pending")

    def targets(near: DataFrame, margin: float) -> DataFrame:
        # Names at distance 1 share no character and are left to the first names.
        t = F.least(F.col("d_min") + 2.0 * margin + slack - F.col("d"), F.lit(1.0 - TIE_SLACK))
        return pending.drop("d_min").join(near, "ls_dep").withColumn("t", t).where("t >= 0")

    found = []
    slack = 3 * TIE_SLACK

    def settle(candidates: DataFrame, margin: float) -> None:
        nonlocal pending
        limit = F.col("d_min") / 2.0 + margin + TIE_SLACK
        within = materialize(best(candidates).join(nearest, "ls_dep").where(F.col("best.score") <= limit)
                             .drop("d_min"), "search_found")
        found.append(within)
        pending = pending.join(within, _QUERY, "left_anti")

    if bounds:
        near = departments.around(nearest, 2.0 * max(bounds) + slack)
    for margin in bounds:
        # Departments without a common character are left to the comparison.
        reachable = targets(near, margin).where((F.col("d_min") + 2.0 * margin + slack < 1.0 - TIE_SLACK)
                                                & (F.length("ls_mun") <= SIGNED_SIZE))
        settle(_by_signature(reachable, dimension, 2.0 * margin + slack, rarest_first, longest), margin)
    pending = materialize(pending.select(*_QUERY, "d_min"), "search_pending")

    # The nearest departments first: their best score tells how far others can matter.
    near = departments.within(pending.groupBy("ls_dep").agg((F.max("d_min") + TIE_SLACK).alias("t")))
    close = materialize(best(_by_comparison(pending.join(near, "ls_dep").withColumn("t", F.lit(1.0)), dimension)
                             .unionByName(_first_names(pending, near, dimension))), "search_close")
    improvable = close.join(nearest, "ls_dep").select(
        *_QUERY, "d_min", (2.0 * F.col("best.score") + slack).alias("reach"))
    if not exact:
        improvable = improvable.withColumn("reach", F.least("reach", F.col("d_min") + APPROXIMATE_REACH))
    near = materialize(departments.within(improvable.groupBy("ls_dep").agg(F.max("reach").alias("t"))),
                       "search_departments")
    further = (improvable.join(near, "ls_dep")
               .where((F.col("d") > F.col("d_min") + TIE_SLACK) & (F.col("d") <= F.col("reach")))
               .withColumn("t", F.col("reach") - F.col("d")))
    found += [close, best(_by_comparison(further, dimension))]
    chosen = reduce(DataFrame.unionByName, found).groupBy(*_QUERY).agg(F.min("best").alias("best"))
    # Written, so that callers that read the result often do not repeat the last pass.
    return materialize(names.join(chosen, _QUERY, "left").select(
        "l_dep", "l_mun", F.col("best.first.dep").alias("r_dep"),
        F.col("best.first.mun").alias("r_mun"), F.col("best.score").alias("score")), "search_result")


def dimension_pairs(dim: DataFrame, dep: str = "Departamento", mun: str = "Municipio",
                    key: str = "Depmun") -> DataFrame:
    """Distinct non-null name pairs of the dimension with their smallest key."""
    return (dim.filter(F.col(dep).isNotNull() & F.col(mun).isNotNull())
            .groupBy(F.col(dep).alias("r_dep"), F.col(mun).alias("r_mun"))
            .agg(F.min(key).alias("r_key")))


def name_crosswalk(fact_pairs: DataFrame, dim: DataFrame, dep: str = "depa_nombre",
                   mun: str = "muni_nombre", exact: bool = True) -> DataFrame:
    """Nearest dimension name pair for each distinct fact pair.

    ``fact_pairs`` holds distinct ``dep, mun`` values.  Returns ``dep, mun,
    Departamento, Municipio, distProm``; a pair with a null name has null
    choice and distance.
    """
    complete = fact_pairs.filter(F.col(dep).isNotNull() & F.col(mun).isNotNull())
    left = complete.select(F.col(dep).alias("l_dep"), F.col(mun).alias("l_mun"))
    best = nearest_pairs(left, dimension_pairs(dim), exact=exact)
    chosen = best.select(
        F.col("l_dep").alias(dep), F.col("l_mun").alias(mun),
        F.col("r_dep").alias("Departamento"), F.col("r_mun").alias("Municipio"),
        F.col("score").alias("distProm"))
    incomplete = fact_pairs.filter(F.col(dep).isNull() | F.col(mun).isNull()).select(
        dep, mun, F.lit(None).cast("string").alias("Departamento"),
        F.lit(None).cast("string").alias("Municipio"),
        F.lit(None).cast("double").alias("distProm"))
    return chosen.unionByName(incomplete)


def candidate_counts(fact_pairs: DataFrame, dim: DataFrame, dep: str = "depa_nombre",
                     mun: str = "muni_nombre") -> DataFrame:
    """How many registry name pairs the exact search scores for each fact pair.

    ``fact_pairs`` holds distinct ``dep, mun`` values (pairs with a null
    name are not searched).  Returns ``dep, mun``, ``candidatos`` (distinct
    registry pairs scored over all passes, pairs of equal character sets
    counted once), ``pares_registro`` (all registry pairs) and ``fraccion`` =
    their ratio.  Names that were only compared as bit masks and were not the
    nearest of their block are not counted.
    """
    complete = fact_pairs.filter(F.col(dep).isNotNull() & F.col(mun).isNotNull())
    left = complete.select(F.col(dep).alias("l_dep"), F.col(mun).alias("l_mun"))
    right = dimension_pairs(dim)
    total = right.count()
    scored: list[DataFrame] = []
    nearest_pairs(left, right, scored=scored)
    per_pair = reduce(DataFrame.unionByName, scored).distinct().groupBy(*_QUERY).agg(
        F.count("*").alias("candidatos"))
    out = left.withColumns({"ls_dep": _set_key("l_dep"), "ls_mun": _set_key("l_mun")}) \
        .join(per_pair, _QUERY, "left")
    n = F.coalesce(F.col("candidatos"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("l_dep").alias(dep), F.col("l_mun").alias(mun), n.alias("candidatos"),
        F.lit(total).cast("bigint").alias("pares_registro"),
        (n / F.lit(total)).alias("fraccion"))


def resolve_pairs(fact_pairs: DataFrame, dim: DataFrame, dep: str = "depa_nombre",
                  mun: str = "muni_nombre", exact: bool = True) -> DataFrame:
    """Resolve each distinct fact name pair: exact match, else the crosswalk.

    Returns ``dep, mun`` (the pair as in the facts), ``to_dep, to_mun`` (the
    dimension names it resolves to), ``tCruce`` (``Exacto`` or
    ``Distancia``) and ``distProm`` (null for exact pairs).
    """
    # The distinct pairs are split in two below; writing them once keeps
    # the facts from being scanned and de-duplicated twice.
    fact_pairs = materialize(fact_pairs, "fact_name_pairs")
    dim_names = dim.select(F.col("Departamento").alias("_d"),
                           F.col("Municipio").alias("_m")).distinct()
    cond = F.col(dep).eqNullSafe(F.col("_d")) & F.col(mun).eqNullSafe(F.col("_m"))
    matched = fact_pairs.join(dim_names, cond, "left_semi")
    unmatched = fact_pairs.join(dim_names, cond, "left_anti")
    exact_rows = matched.select(
        dep, mun, F.col(dep).alias("to_dep"), F.col(mun).alias("to_mun"),
        F.lit("Exacto").alias("tCruce"), F.lit(None).cast("double").alias("distProm"))
    cw = name_crosswalk(unmatched, dim, dep, mun, exact)
    fuzzy_rows = cw.select(
        dep, mun, F.col("Departamento").alias("to_dep"), F.col("Municipio").alias("to_mun"),
        F.lit("Distancia").alias("tCruce"), "distProm")
    return exact_rows.unionByName(fuzzy_rows)


def _same_names(dep: str, mun: str):
    """Equal name pairs; a null name equals a null name."""
    return F.col(dep).eqNullSafe(F.col("_d")) & F.col(mun).eqNullSafe(F.col("_m"))


def exact_matches(facts: DataFrame, dim: DataFrame, dep: str = "depa_nombre",
                  mun: str = "muni_nombre",
                  attributes: list[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """Fact rows whose name pair a dimension row has, with that row's attributes."""
    d = dim.select(F.col("Departamento").alias("_d"), F.col("Municipio").alias("_m"), *attributes)
    return (facts.join(d, _same_names(dep, mun)).drop("_d", "_m")
            .withColumn("tCruce", F.lit("Exacto")))


def unmatched_rows(facts: DataFrame, dim: DataFrame, dep: str = "depa_nombre",
                   mun: str = "muni_nombre") -> DataFrame:
    """Fact rows whose name pair no dimension row has."""
    names = dim.select(F.col("Departamento").alias("_d"), F.col("Municipio").alias("_m"))
    return facts.join(names, _same_names(dep, mun), "left_anti")


def attach_dimension(resolution: DataFrame, dim: DataFrame,
                     attributes: list[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """One row per resolved pair and dimension row holding its target names.

    Exact pairs join null-safely (a null name matches a null name); chosen
    pairs join on plain equality, and a pair without a choice keeps one row
    with null attributes.
    """
    d = dim.select(F.col("Departamento").alias("_d"), F.col("Municipio").alias("_m"),
                   *attributes)
    exact_res = resolution.filter(F.col("tCruce") == "Exacto")
    fuzzy_res = resolution.filter(F.col("tCruce") == "Distancia")
    exact_cond = (F.col("to_dep").eqNullSafe(F.col("_d"))
                  & F.col("to_mun").eqNullSafe(F.col("_m")))
    fuzzy_cond = (F.col("to_dep") == F.col("_d")) & (F.col("to_mun") == F.col("_m"))
    a = exact_res.join(d, exact_cond, "inner").drop("_d", "_m")
    b = fuzzy_res.join(d, fuzzy_cond, "left").drop("_d", "_m")
    return a.unionByName(b)


def link_records(facts: DataFrame, dim: DataFrame, dep: str = "depa_nombre",
                 mun: str = "muni_nombre", entity: str = "nits_nit",
                 exact: bool = True, resolution: DataFrame | None = None,
                 count_entities: bool = True, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Link every fact row to the dimension and count rows per entity.

    Output: the fact columns (names replaced by the resolved names), the
    dimension attributes, ``tCruce`` and ``no_sedes`` = linked rows sharing
    ``entity`` (null is one group).  Only distinct name pairs are resolved;
    the facts are joined to the resolution once.  ``no_sedes`` is a grouped
    count joined back, so a hot entity value is combined map-side instead
    of being gathered into one window partition, and entities with more
    than ``hot_rows`` rows join through a broadcast.
    """
    if resolution is None:
        pairs = facts.select(dep, mun).distinct()
        resolution = resolve_pairs(pairs, dim, dep, mun, exact)
    keyed = materialize(attach_dimension(resolution, dim).withColumnRenamed(dep, "_fd")
                        .withColumnRenamed(mun, "_fm"), "keyed_resolution")
    # One row per distinct name pair (and registry repeat): usually far
    # smaller than the facts.  Broadcast it when its counted size allows, so
    # a hot name pair never lands in one shuffle partition; otherwise the
    # planner's shuffle join with adaptive skew splitting applies.
    broadcastable = keyed.count() <= MAX_BROADCAST_PAIRS
    if broadcastable:
        keyed = F.broadcast(keyed)
    fact_cols = [c for c in facts.columns]
    cond = F.col(dep).eqNullSafe(F.col("_fd")) & F.col(mun).eqNullSafe(F.col("_fm"))
    joined = facts.join(keyed, cond, "inner")
    linked = joined.select(
        *[F.col("to_dep").alias(c) if c == dep else F.col("to_mun").alias(c) if c == mun
          else F.col(c) for c in fact_cols],
        *DIMENSION_ATTRIBUTES, "tCruce")
    if not count_entities:
        return linked
    # Linked rows per entity, counted from a pruned scan of the facts: each
    # fact row yields as many linked rows as its pair has registry rows.
    mult = keyed.groupBy("_fd", "_fm").agg(F.count("*").alias("_mult"))
    fact_keys = facts.select(dep, mun, entity)
    counts = (fact_keys.join(F.broadcast(mult) if broadcastable else mult,
                             F.col(dep).eqNullSafe(F.col("_fd"))
                             & F.col(mun).eqNullSafe(F.col("_fm")), "inner")
              .groupBy(F.col(entity).alias("_k0"))
              .agg(F.sum("_mult").cast("bigint").alias("no_sedes")))
    return join_counts_back(linked, counts, [entity], hot_rows)


def uncovered_dimension(dim: DataFrame, resolution: DataFrame) -> DataFrame:
    """Dimension rows whose name pair no fact pair resolved to (nulls equal)."""
    reached = (resolution.filter((F.col("tCruce") == "Exacto")
                                 | F.col("to_dep").isNotNull() | F.col("to_mun").isNotNull())
               .select(F.col("to_dep").alias("_d"), F.col("to_mun").alias("_m")).distinct())
    cond = (F.col("Departamento").eqNullSafe(F.col("_d"))
            & F.col("Municipio").eqNullSafe(F.col("_m")))
    return dim.join(reached, cond, "left_anti")
