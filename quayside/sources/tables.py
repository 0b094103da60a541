"""Named tables: read every row and column of a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a folder of tables, all rows and columns.

    Column pruning and filter pushdown reach the Parquet scan through the
    lazy plan, so callers select only what they need.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy per-row parsing.

    A table that fits in one file split is scanned by one task; parsing it
    there would leave the other cores idle. When the scan has fewer
    partitions than the cluster's default parallelism, rows are dealt out
    round-robin, which shuffles them once; inputs with enough splits pass
    through untouched. Only the placement of rows changes, never the result.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
