"""Joins and sums over time order that never put a whole group, or all rows, into one task.

Rows are cut into ordered ranges of about equal size (see ``ranking``). What a range needs to know of the
earlier ones is summed up per range first: its last row, its sums or its greatest value. No operator
here forms pairs of rows, so the work grows with the rows alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.ranking import earlier_sums, in_ranges, join_ranges
from quayside.session import ship_package, stored


def as_of_join(left: DataFrame, right: DataFrame, on: list[str], left_at: str, right_at: str, name: str,
               ties: list[str] | None = None, strictly: bool = False) -> DataFrame:
    """``left`` with ``name``: the latest row of ``right`` with the same keys and a time at or before its own, as a struct.

    With ``strictly`` it must be earlier. Among rows of equal time the greatest by ``ties`` counts. Rows of
    ``left`` without such a row get NULL, as do those whose key or time is NULL. A key may hold any share of the rows.
    """
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*on, right_at]])
    found = right.where(known).select(
        *on, F.col(right_at).alias("_at"), F.lit(1).alias("_side"),
        F.struct(F.lit(0), *ties or []).alias("_tie"), F.struct(*right.columns).alias(name))
    none = {c: F.lit(None).cast(found.schema[c].dataType) for c in ("_tie", name)}
    asking = left.select(*on, F.col(left_at).alias("_at"), F.lit(0 if strictly else 2).alias("_side"),
                         F.struct(*left.columns).alias("_row")).withColumns(none)
    order = ["_at", "_side", "_tie"]
    placed = in_ranges(found.unionByName(asking, allowMissingColumns=True), [*on, *order])
    ranges = placed.groupBy(*on, "_range").agg(
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*on).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(*on, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    here = Window.partitionBy(*on, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (join_ranges(placed, carried, on)
            .select("_row", F.coalesce(F.last(name, ignorenulls=True).over(here), F.col("_carried")).alias(name))
            .where("_row IS NOT NULL").select("_row.*", name))


def trailing_sums(df: DataFrame, at: str, width: str, sums: dict[str, str]) -> DataFrame:
    """``(at, *sums)`` for each distinct time: sums over all rows from ``width`` before it up to it, both ends included.

    ``sums`` maps new names to columns, which should be whole numbers or decimals: a frame is the difference
    of two running sums, which is exact for these only. Rows without a time are left out.
    """
    moments = (df.where(F.col(at).isNotNull()).groupBy(at)
               .agg(*[F.coalesce(F.sum(column), F.lit(0)).alias(f"_at_{name}") for name, column in sums.items()]))
    running = earlier_sums(moments, [], [at], {name: f"_at_{name}" for name in sums})
    upto = stored(running.select(at, *[(F.col(name) + F.col(f"_at_{name}")).alias(name) for name in sums]), "running-sums")
    framed = as_of_join(upto.withColumn("_start", F.col(at) - F.expr(f"INTERVAL {width}")), upto, [], "_start", at,
                        "_before", strictly=True)
    return framed.select(at, *[(F.col(name) - F.coalesce(F.col(f"_before.{name}"), F.lit(0))).alias(name) for name in sums])


def lower_in_both(df: DataFrame, id_col: str, group_cols: list[str], first: str, second: str, name: str) -> DataFrame:
    """``(id, name)``: how many rows of the same group are lower than each row in both columns.

    ``first`` must be a whole number; no column may be NULL and the id must be unique. Two numbers first differ in
    one binary digit, where the lower one has 0. So for every digit, rows that agree in all higher ones are put in the
    order of ``second``, and each row with a 1 there counts the rows with a 0 before it.
    """
    low, high = df.agg(F.min(first), F.max(first)).first()
    digits = int(high - low).bit_length() if low is not None else 0
    number = F.col(first).cast("long") - F.lit(low or 0)
    rows = (df.select(F.col(id_col).alias("_id"), *group_cols, F.col(second).alias("_second"), number.alias("_first"),
                      F.explode(F.array([F.lit(d) for d in range(digits)]).cast("array<int>")).alias("_digit"))
            .withColumn("_above", F.expr("shiftright(_first, _digit + 1)"))
            .withColumn("_zero", F.expr("1 - (shiftright(_first, _digit) & 1)")))
    # equal values of the second column are not lower: rows with a 1 come before those with a 0
    counted = earlier_sums(rows, [*group_cols, "_digit", "_above"], ["_second", "_zero", "_id"], {"_lower": "_zero"})
    found = counted.where("_zero = 0").groupBy("_id").agg(F.sum("_lower").alias("_lower"))
    return (df.select(F.col(id_col).alias("_id")).join(found, "_id", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("_lower", F.lit(0)).alias(name)))


def _doubled_maxima(values: np.ndarray) -> list[np.ndarray]:
    """Greatest values of all runs of 1, 2, 4, ... neighbours."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.maximum(levels[-1][:-half], levels[-1][half:]))
    return levels


def greatest_between(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The greatest of ``values[start:stop]`` for arrays of bounds with start < stop."""
    levels = _doubled_maxima(values)
    level = np.frexp(stop - start)[1] - 1
    out = np.empty(len(start), values.dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.maximum(levels[k][start[at]], levels[k][stop[at] - (1 << k)])
    return out


def _peaks(rows: pd.DataFrame) -> pd.DataFrame:
    """How many intervals run at most within the part of each interval that lies in one range of points."""
    rows = rows.sort_values(["_at", "_opens", "_id"], ignore_index=True)
    opens, ids = rows["_opens"].to_numpy(bool), rows["_id"].to_numpy()
    # what runs before the first point and after each one; an interval that began earlier runs at the first of these
    running = np.cumsum(np.r_[rows["_starts"].iloc[0] - rows["_ends"].iloc[0], np.where(opens, 1, -1)])
    start = pd.Series(np.flatnonzero(opens) + 1, ids[opens])
    stop = pd.Series(np.flatnonzero(~opens) + 1, ids[~opens])
    every = start.index.union(stop.index)
    return pd.DataFrame({"_id": every, "_peak": greatest_between(
        running, start.reindex(every, fill_value=0).to_numpy(), stop.reindex(every, fill_value=len(running)).to_numpy())})


def _with_middle(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Let ``_peak`` also cover the ranges between those of an interval's ends.

    The greatest values of the ranges, one each, are put together in runs of 1, 2, 4, ...; two runs cover any middle.
    """
    after = F.col("_starts") - F.col("_ends") + F.when(F.col("_opens"), 1).otherwise(-1)
    found = points.groupBy("_range").agg(F.max(after).alias("most")).collect()
    values = np.zeros(max((r["_range"] for r in found), default=0) + 1, np.int64)
    for row in found:
        values[row["_range"]] = row["most"]
    runs = points.sparkSession.createDataFrame(
        pd.concat([pd.DataFrame({"_level": k, "_from": np.arange(len(v)), "_most": v})
                   for k, v in enumerate(_doubled_maxima(values))]), "_level int, _from int, _most long")
    width = F.col("_high") - F.col("_low") - 1
    level = F.when(width > 0, F.floor(F.log2(width + 0.5)).cast("int"))
    for start in (F.col("_low") + 1, F.col("_high") - F.call_function("shiftleft", F.lit(1), F.col("_level"))):
        spans = (spans.withColumn("_level", level).withColumn("_from", start).join(runs, ["_level", "_from"], "left")
                 .withColumn("_peak", F.greatest("_peak", "_most")).drop("_level", "_from", "_most"))
    return spans


def overlaps(intervals: DataFrame, id_col: str, start: str, end: str) -> DataFrame:
    """``(id, n_overlapping, peak)``: the other intervals that share a moment with each one, and how many run at once.

    Intervals hold their start but not their end, must not be empty and have unique whole numbers as ids. Those that
    overlap one are all that begin before its end, less those that end by its start. ``peak`` is the largest number,
    itself included, that run at one moment of it.
    """
    ship_package(intervals.sparkSession)
    points = intervals.select(F.col(id_col).cast("long").alias("_id"), F.explode(F.array(
        F.struct(F.col(start).alias("_at"), F.lit(True).alias("_opens")),
        F.struct(F.col(end).alias("_at"), F.lit(False).alias("_opens")))).alias("p")).select("_id", "p.*")
    order = ["_at", "_opens", "_id"]        # at the same moment ends come first
    points = points.withColumns({"_s": F.col("_opens").cast("long"), "_e": (~F.col("_opens")).cast("long")})
    counted = stored(earlier_sums(points, [], order, {"_starts": "_s", "_ends": "_e"}, keep_range=True), "interval-points")
    spans = counted.groupBy("_id").agg(
        (F.max(F.when(~F.col("_opens"), F.col("_starts"))) - F.max(F.when(F.col("_opens"), F.col("_ends"))) - 1)
        .alias("n_overlapping"), F.min("_range").alias("_low"), F.max("_range").alias("_high"))
    peaks = (counted.groupBy("_range").applyInPandas(_peaks, "_id long, _peak long")
             .groupBy("_id").agg(F.max("_peak").alias("_peak")))
    return (_with_middle(spans.join(peaks, "_id"), counted)
            .select(F.col("_id").alias(id_col), "n_overlapping", F.col("_peak").alias("peak")))
