"""Reading the input tables and passing texts to vectorised Python code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values up to which a side of a join is broadcast; beyond, Spark shuffles both sides.
BROADCAST_VALUES = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small(side: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Mark a side of a join for broadcast if it is counted to be small enough.

    ``weight`` is the number of values in a row, for rows with long arrays.
    ``side`` is best a written or checkpointed table, as counting reads it.
    """
    values = side.agg(F.sum(weight if isinstance(weight, Column) else F.lit(weight))).first()[0]
    return F.broadcast(side) if (values or 0) <= BROADCAST_VALUES else side


def text_slices(batches: Iterator[pa.RecordBatch],
                max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes``, or one row.

    Arrow batches are cut by rows; with long texts one batch can be large,
    and Python objects made from it several times larger.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def key_runs(batches: Iterator[pa.RecordBatch], key: str,
             limit: int) -> Iterator[tuple[list[pa.RecordBatch], bool]]:
    """Runs of at least two rows with equal ``key``, from batches sorted by it.

    Yields the run's rows, in parts, and True.  Of a run of more than
    ``limit`` rows, parts come as they arrive, with False, so that no more
    is held at once.
    """
    parts: list[pa.RecordBatch] = []
    held, current = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
        edge = (starts == 0) | (stops == len(keys))  # may go on in the next batch or from the last
        for i in np.flatnonzero(edge | (stops - starts > 1)):
            if current is None or keys[starts[i]] != current:
                if 1 < held <= limit:
                    yield parts, True
                parts, held, current = [], 0, keys[starts[i]]
            parts.append(batch.slice(starts[i], stops[i] - starts[i]))
            held += int(stops[i] - starts[i])
            if held > limit:
                yield parts, False
                parts = []
    if 1 < held <= limit:
        yield parts, True
