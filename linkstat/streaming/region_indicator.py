"""Streaming regional indicator over arriving provider rows.

The municipality registry is static.  Per batch the new provider rows are
cleaned, their name pairs not yet resolved are resolved against the
registry (a pair's municipality never changes as rows arrive), the rows
are linked, and their counts per municipality are added to the running
``counts`` state.  The regional table is recomputed from that state --
one row per municipality, not per provider -- and written after each
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstat.operators import clean, indicators, link
from linkstat.operators.indicators import PLACE_KEYS
from linkstat.sources.registry import PRESTADOR_COLUMNS
from linkstat.streaming.state import read_all, read_snapshot, run_available, write_snapshot


def _process(state_dir: str, dim: DataFrame):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The cleaned batch is read for its name pairs and for the linkage.
        facts = clean.clean_prestadores(batch.select(*PRESTADOR_COLUMNS)).persist()
        pairs = facts.select("depa_nombre", "muni_nombre").distinct()
        if batch_id > 0:
            known = read_snapshot(spark, state_dir, "resolution", batch_id - 1)
            cond = (pairs["depa_nombre"].eqNullSafe(known["depa_nombre"])
                    & pairs["muni_nombre"].eqNullSafe(known["muni_nombre"]))
            new = link.resolve_pairs(pairs.join(known, cond, "left_anti"), dim)
            resolution = known.unionByName(new)
        else:
            resolution = link.resolve_pairs(pairs, dim)
        write_snapshot(resolution, state_dir, "resolution", batch_id)
        resolution = read_snapshot(spark, state_dir, "resolution", batch_id)

        linked = link.link_records(facts, dim, resolution=resolution, count_entities=False)
        counts = linked.groupBy(*PLACE_KEYS, "Poblacion").agg(F.count("*").alias("_c"))
        if batch_id > 0:
            prev = read_snapshot(spark, state_dir, "counts", batch_id - 1)
            counts = prev.unionByName(counts)
        counts = counts.groupBy(*PLACE_KEYS, "Poblacion").agg(F.sum("_c").alias("_c"))
        write_snapshot(counts, state_dir, "counts", batch_id)
        counts = read_snapshot(spark, state_dir, "counts", batch_id)

        facts.unpersist()
        result = region_table(counts, link.uncovered_dimension(dim, resolution))
        write_snapshot(result, state_dir, "result", batch_id)
    return process


def region_table(counts: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Regional indicator from running site counts per municipality and population."""
    return indicators.region_indicator(indicators.municipality_rows(counts, uncovered))


def stream_region_indicator(prestadores: DataFrame, dim: DataFrame, state_dir: str,
                            checkpoint_dir: str) -> DataFrame:
    """Run until the stream is drained and return the latest regional table.

    ``prestadores`` is a streaming DataFrame of raw provider rows and
    ``dim`` the cleaned municipality registry.
    """
    run_available(prestadores, _process(state_dir, dim), checkpoint_dir)
    return latest_result(prestadores.sparkSession, state_dir)


def latest_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The regional table written by the most recent batch."""
    allr = read_all(spark, state_dir, "result")
    last = allr.agg(F.max("batch").alias("_last"))
    return allr.join(last, allr["batch"] == last["_last"], "left_semi").drop("batch")
