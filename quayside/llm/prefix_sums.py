"""Running sums over groups of any size.

A running sum in one window would put a whole group into one task. Here every
group is cut into ranges of a hashed order key, so many that a range stays small
even if one group holds most rows. The totals of the ranges are added up first;
each range then needs only its own offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 5_000


def ranges_for(n_rows: int) -> int:
    """Number of key ranges that keeps each one small."""
    return -(-n_rows // ROWS_PER_RANGE) or 1


def key_range(key: str, ranges: int):
    """Range of a 64-bit hash; ranges follow the order of the key's upper bits."""
    return F.floor(F.shiftrightunsigned(key, 33) * ranges / (1 << 31))


def with_sum_before(rows: DataFrame, totals: DataFrame, group: str, key: str, value: str, ties: list[str],
                    name: str, ranges: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    The order is that of ``key_range(key)``, the key and ``ties``. ``totals`` holds the
    same rows, or just these columns of them; it is only summed up per range. Groups
    and values must not be null. The columns ``_range`` and ``_offset`` are used on the way.
    """
    sums = totals.groupBy(group, key_range(key, ranges).alias("_range")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_range", key_range(key, ranges)).join(offsets, [group, "_range"])
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_range", "_offset"))
