"""Bring a table up to date with another one and say which rows changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import stored
from quayside.sinks.tables import overwrite_staged


def row_changes(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Each distinct row that the two hold a different number of times, with ``copies_added`` to ``destination``.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0, as in any grouping. Both tables are counted in one
    pass; a row that is repeated millions of times is counted before it is shuffled.
    """
    counted = source.withColumn("_copies", F.lit(1)).unionByName(destination.withColumn("_copies", F.lit(-1)))
    return (counted.groupBy(*source.columns).agg(F.sum("_copies").alias("copies_added")).where("copies_added != 0"))


def sync_table(source: DataFrame, table: str) -> DataFrame:
    """Make ``table`` hold exactly the rows of ``source`` and return what changed.

    The source is computed once. The table is switched to the new rows after these and the changes are written, so
    a failed job leaves it as it was.
    """
    rows = stored(source, "sync-source")
    changes = stored(row_changes(rows, source.sparkSession.table(table)), "sync-changes")
    overwrite_staged(rows, table)
    return changes
