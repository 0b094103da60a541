"""Skew-safe ranking: top-k, exact order statistics and running maxima per group.

A plain window over a group sends every row of the group to one task, which
fails when one key holds a third of the data. The operators here never do that:

* ``top_k_per_group`` ranks first within (group, salt) sub-groups, keeps at
  most k rows of each, then ranks the few survivors per group.
* ``kth_smallest_per_group``, ``earlier_maximum`` and ``earlier_sums`` cut the ordered rows into
  ranges of bounded size, sum up each range of a group, and carry the sums
  over to the later ranges; a window then spans one range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

DEFAULT_SALTS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salts: int = DEFAULT_SALTS,
                    salt_cols: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``order`` must be a total order (include a unique tiebreaker) for the
    result to be deterministic. Rows are salted by a hash of ``salt_cols``
    (default: all columns) so a hot group is ranked by many tasks at once.
    """
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salts)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_r", F.row_number().over(local))
                 .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))


def in_ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """The rows in ranges of about equal size, numbered in order in ``_range``.

    They are written to the shared folder, so every later step sees the same ranges.
    """
    return stored(df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id()), "ranges")


def join_ranges(rows: DataFrame, ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add the columns of ``ranges`` to the rows of the same group and range; NULL is a group too."""
    keys = [*group_cols, "_range"]
    other = ranges.withColumnsRenamed({c: f"_of_{c}" for c in keys})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
    return rows.join(other, same).drop(*[f"_of_{c}" for c in keys])


def kth_smallest_per_group(df: DataFrame, group_cols: list[str], value: str, quantile: float) -> DataFrame:
    """Exact value at 1-based rank ``k = ceil(quantile * n)`` in each group.

    ``value`` must hold no NULL or NaN. Returns per group: ``n``, ``k``,
    ``kth`` (the value at rank k), ``below`` (rows strictly smaller) and
    ``below_sum`` (their sum, NULL if there are none), which is what tail
    statistics need. Equal values are counted together first, so ties take one row.
    """
    counted = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_rows"))
    placed = in_ranges(counted, [*group_cols, value])
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (placed.groupBy(*group_cols, "_range")
              .agg(F.sum("_rows").alias("_here"), F.sum(F.col(value) * F.col("_rows")).alias("_sum"))
              .select(*group_cols, "_range", "_here", F.sum("_here").over(group).alias("n"),
                      F.coalesce(F.sum("_here").over(earlier), F.lit(0)).alias("_skipped"),
                      F.sum("_sum").over(earlier).alias("_skipped_sum"))
              .withColumn("k", _exact_ceil(F.col("n"), quantile))
              .where("_skipped < k AND k <= _skipped + _here").drop("_here"))
    smaller = group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (join_ranges(placed, wanted, group_cols)
            .select(*group_cols, "n", "k", F.col(value).alias("kth"), "_rows",
                    (F.col("_skipped") + F.coalesce(F.sum("_rows").over(smaller), F.lit(0))).alias("below"),
                    _nullsafe_add(F.col("_skipped_sum"), F.sum(F.col(value) * F.col("_rows")).over(smaller))
                    .alias("below_sum"))
            .where("below < k AND k <= below + _rows").drop("_rows"))


def earlier_maximum(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the earlier rows of the same group (NULL if there is none).

    ``order_cols`` must order the rows of a group without ties. With no
    ``group_cols`` all rows are one group.
    """
    placed = in_ranges(df, [*group_cols, *order_cols])
    ranges = placed.groupBy(*group_cols, "_range").agg(F.max(value).alias("_max"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(*group_cols, "_range", F.max("_max").over(before).alias("_carried"))
    within = (Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (join_ranges(placed, carried, group_cols)
            .withColumn(name, F.greatest("_carried", F.max(value).over(within))).drop("_range", "_carried"))


def earlier_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sums: dict[str, str],
                 keep_range: bool = False) -> DataFrame:
    """Add the sum of each column in ``sums`` (new name: column) over the earlier rows of the same group, 0 at first.

    ``order_cols`` must order the rows of a group without ties. ``keep_range`` keeps ``_range``, the number of the
    ordered range that holds the row.
    """
    placed = in_ranges(df, [*group_cols, *order_cols])
    ranges = placed.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(*group_cols, "_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0))
                                                     .alias(f"_{name}") for name in sums])
    within = (Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (join_ranges(placed, carried, group_cols)
            .withColumns({name: F.col(f"_{name}") + F.coalesce(F.sum(c).over(within), F.lit(0))
                          for name, c in sums.items()})
            .drop(*[f"_{name}" for name in sums], *[] if keep_range else ["_range"]))


def _exact_ceil(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in decimal arithmetic, so 0.01 * 300 is exactly 3."""
    return F.ceil(n.cast("decimal(20,0)") * F.lit(repr(fraction)).cast("decimal(20,10)")).cast("bigint")


def _nullsafe_add(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
