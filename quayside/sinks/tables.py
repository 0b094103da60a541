"""Table sinks: append by name, staged overwrite, query append, load counts.

Tables are catalog tables stored as Parquet. Appends go through Spark's file
commit protocol, so a failed job adds no files. Overwrites never delete the
live data first: the new rows are written to a fresh folder and the table is
pointed at it only after that write has committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class TableRefused(ValueError):
    """Raised when a write is refused before any data is touched."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    raise TableRefused(f"table {table} has no location")


def append_by_name(df: DataFrame, table: str) -> DataFrame:
    """Append rows to ``table``, matching columns by name; create it if missing.

    A rerun appends the same rows again. Columns of the table missing from
    ``df`` are an error, as are extra columns, so a typo never lands silently.
    Returns the appended frame (lazy) for chaining.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        target = spark.table(table).schema
        wanted = {f.name.lower() for f in target.fields}
        given = {c.lower(): c for c in df.columns}
        if set(given) != wanted:
            raise TableRefused(
                f"columns {sorted(given)} do not match table {table} columns {sorted(wanted)}")
        ordered = df.select([F.col(given[f.name.lower()]).cast(f.dataType).alias(f.name)
                             for f in target.fields])
        ordered.write.mode("append").format("parquet").saveAsTable(table)
        return ordered
    df.write.mode("append").format("parquet").saveAsTable(table)
    return df


def append_counted(df: DataFrame, table: str) -> tuple[int, int]:
    """Append and report ``(loaded_rows, total_rows)``.

    ``loaded_rows`` is observed on the write itself (no second pass over the
    input); ``total_rows`` is the table's row count afterwards, which Spark
    answers from Parquet footers.
    """
    observation = Observation("load")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    append_by_name(observed, table)
    loaded = int(observation.get["rows"])
    total = df.sparkSession.table(table).count()
    return loaded, total


def overwrite_staged(df: DataFrame, table: str, *, source_table: str | None = None) -> str:
    """Replace all rows of ``table`` with ``df``, keeping old rows on failure.

    The rows are first written to a new folder beside the table. Only after
    that write commits is the table pointed at the folder, so a failure at
    any point leaves the old rows readable, and later appends still work.
    A missing table is created from ``df``'s schema. When ``source_table``
    is given, copying a table onto itself is refused. A table whose schema
    differs from ``df`` is refused before anything is written.
    """
    spark = df.sparkSession
    if source_table is not None and _same_table(spark, source_table, table):
        raise TableRefused(f"refusing to copy {source_table} onto itself")
    staged = stage_rows(df, table)
    switch_table(spark, table, staged)
    return staged


def stage_rows(df: DataFrame, table: str) -> str:
    """Write the rows that ``table`` is to hold to a new folder beside it; the table stays as it is."""
    spark = df.sparkSession
    if table_exists(spark, table):
        current = spark.table(table).schema
        if [(f.name, f.dataType) for f in current.fields] != [(f.name, f.dataType) for f in df.schema.fields]:
            raise TableRefused(f"schema of {table} differs from the new rows")
        parent = table_location(spark, table).rstrip("/").rsplit("/", 1)[0]
    else:
        parent = _database_location(spark, table).rstrip("/")
    leaf = table.split(".")[-1].strip("`")
    staged = f"{parent}/{leaf}__v{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staged)
    return staged


def switch_table(spark: SparkSession, table: str, staged: str) -> None:
    """Point ``table`` at a folder of staged rows, creating it if missing."""
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{staged}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=staged, source="parquet")


def query_append(spark: SparkSession, sql_text: str, table: str) -> None:
    """Run a query and append its result to ``table``; return nothing.

    Each call reruns the query (nothing is cached) and appends again.
    """
    append_by_name(spark.sql(sql_text), table)


def _same_table(spark: SparkSession, a: str, b: str) -> bool:
    if a == b:
        return True
    if table_exists(spark, a) and table_exists(spark, b):
        return table_location(spark, a).rstrip("/") == table_location(spark, b).rstrip("/")
    return False


def _database_location(spark: SparkSession, table: str) -> str:
    parts = table.split(".")
    database = parts[0].strip("`") if len(parts) > 1 else spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(database).locationUri
