"""Row replication and column prepending.

``replicate_rows`` is a UNION ALL of n evaluations of one input, written as
a single scan: each row is exploded into n numbered copies inside the same
stage, so the input is read once and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_rows(df: DataFrame, n: int, copy_col: str = "copy_no") -> DataFrame:
    """Every row ``n`` times, numbered 1..n in ``copy_col`` (placed first)."""
    if n < 0:
        raise ValueError("n must be non-negative")
    copies = F.explode(F.sequence(F.lit(1), F.lit(n))).alias(copy_col)
    return df.select(copies, *[F.col(f"`{c}`") for c in df.columns])


def prepend_columns(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Aliased expressions in front of all existing columns, in order."""
    return df.select(*columns, *[F.col(f"`{c}`") for c in df.columns])


def refuse_existing_names(df: DataFrame, names: list[str]) -> None:
    """Fail before any work if ``df`` already has one of ``names`` (any case)."""
    existing = {c.lower() for c in df.columns}
    clash = [n for n in names if n.lower() in existing]
    if clash:
        raise ValueError(f"input already has generated column(s) {clash}")
