"""Deterministic keep-first per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    Spark rows have no file order, so "first" is an explicit ordering.  The
    ``min`` of a struct compares its fields left to right; the payload fields
    come last and break any remaining tie, so the result never depends on
    partitioning.  ``min`` is partially aggregated before the shuffle, so a hot
    key costs one row per map task.
    """
    fields = [*order, *[p for p in payload if p not in order]]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
