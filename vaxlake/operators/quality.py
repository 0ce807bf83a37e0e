"""Duplicate detection and removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every field that occur more than once, with their count ``n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def keep_first_by_key(df: DataFrame, keys: dict[str, Column], order: Column) -> DataFrame:
    """One row per key value: the row with the smallest ``order`` (NULL keys equal NULL).

    The minimum of ``struct(order, row)`` is a partial aggregate, so each task
    keeps one candidate per key before the shuffle: a key holding a third of
    the table moves one row per task, not its rows. Structs compare field by
    field with NULL first, so rows tied on ``order`` are resolved by the row
    itself and the choice is the same on every run and every partitioning.
    """
    cols = df.columns
    best = F.min(F.struct(order.alias("o"), F.struct(*[F.col(c) for c in cols]).alias("r")))
    picked = df.groupBy(*[v.alias(k) for k, v in keys.items()]).agg(best.alias("__best"))
    return picked.select("__best.r.*")


def drop_duplicate_events(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep one row per ``keys``; the smallest ``order_by`` wins."""
    return keep_first_by_key(df, {k: F.col(k) for k in keys}, F.col(order_by))
