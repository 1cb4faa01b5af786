"""Writing tables to the shared work folder.

Intermediate and result tables go under the folder the session names in
``spark.checkpoint.dir`` -- storage every executor can reach -- so that a
written table both survives executor loss and cuts a long lineage.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return path


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for table ``name`` under the shared folder.

    ``unique`` gives each call its own folder; otherwise the same name maps
    to the same folder, so that a rerun replaces an earlier copy.
    """
    leaf = f"{name}-{uuid.uuid4().hex}" if unique else name
    return os.path.join(shared_dir(spark), "linkstat", leaf)


def input_tag(tables_dir: str) -> str:
    """A folder name for one input folder, different for every full path."""
    path = tables_dir.rstrip("/")
    if "://" not in path:
        path = os.path.abspath(path)
    return f"{os.path.basename(path)}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    The returned DataFrame reads the files back, so downstream jobs start
    from stable storage instead of recomputing the lineage.
    """
    spark = df.sparkSession
    target = path or work_path(spark, name)
    write_table(df, target)
    return spark.read.parquet(target)


def write_report(tables: dict[str, DataFrame], base_path: str) -> dict[str, str]:
    """Write each named table to ``base_path/<name>`` with overwrite; return the paths."""
    paths = {}
    for name, df in tables.items():
        target = os.path.join(base_path, name)
        write_table(df, target)
        paths[name] = target
    return paths
