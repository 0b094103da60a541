"""Repeatable random draws: dates and 17-18 digit ids, exact and uniform.

A draw is a pure function of (seed, column name, row key, copy number), so
it does not change when the data is repartitioned or a task is retried —
unlike ``rand(seed)``, whose stream depends on partition layout. The hash is
MD5; two 60-bit slices of it form a 120-bit integer in ``decimal(38,0)``, and
the draw is that integer modulo the range width. The range of ids is about
2^60 wide, so a 120-bit source keeps the modulo bias below 1e-18; nothing
passes through floating point, so 18-digit bounds are exact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the synthetic response date and transaction id columns.
DATE_LOW = "2021-01-01"
DATE_HIGH = "2021-01-07"
ID_LOW = 90000000000000000
ID_HIGH = 999999999999999999

_TWO_POW_60 = "1152921504606846976"


def draw_source(seed: int | Column, name: str, key: Column, copy: Column | int = 0) -> Column:
    """A 120-bit non-negative integer, uniform, from (seed, name, key, copy)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    copy_col = copy if isinstance(copy, Column) else F.lit(copy)
    digest = F.md5(F.concat_ws("|", seed_col.cast("string"), F.lit(name),
                               key.cast("string"), copy_col.cast("string")))
    high = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")
    low = F.conv(F.substring(digest, 16, 15), 16, 10).cast("decimal(38,0)")
    return high * F.lit(_TWO_POW_60).cast("decimal(38,0)") + low


def rand_range(low: int, high: int, seed: int | Column, key: Column,
               copy: Column | int = 0, name: str = "rand_range") -> Column:
    """An integer uniform on [low, high], both inclusive, as BIGINT."""
    width = F.lit(str(high - low + 1)).cast("decimal(38,0)")
    offset = F.pmod(draw_source(seed, name, key, copy), width)
    return (F.lit(str(low)).cast("decimal(38,0)") + offset).cast("bigint")


def rand_date(low: str, high: str, seed: int | Column, key: Column,
              copy: Column | int = 0, name: str = "rand_date") -> Column:
    """A date uniform on [low, high], both inclusive."""
    days = days_between(low, high)
    offset = F.pmod(draw_source(seed, name, key, copy), F.lit(days).cast("decimal(38,0)"))
    return F.date_add(F.lit(low).cast("date"), offset.cast("int"))


def days_between(low: str, high: str) -> int:
    """Number of dates from ``low`` to ``high``, both included."""
    return (_dt.date.fromisoformat(high) - _dt.date.fromisoformat(low)).days + 1


def id_to_string(value: Column) -> Column:
    """Exact decimal text of an integer id (never via a double, so no 9.0E17)."""
    return value.cast("bigint").cast("string")
