"""Constraint checks that a file-based warehouse does not enforce by itself.

Each check returns its violations as a DataFrame.  All of them aggregate before
any join, so a hot key is one partially aggregated row by the time it shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.functions import literal_table


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """One row per key value occurring in more than one row, with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def orphan_keys(child: DataFrame, child_cols: Sequence[str], parent: DataFrame,
                parent_cols: Sequence[str], count_col: str = "n") -> DataFrame:
    """Distinct non-null child keys that equal no parent key, with their child row counts.

    The child is reduced to one row per key before the anti-join, and the
    parent to its distinct keys, so neither side carries repeated keys into
    the join.
    """
    if len(child_cols) != len(parent_cols):
        raise ValueError("child and parent key lengths differ")
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    counts = child.where(not_null).groupBy(*child_cols).agg(F.count(F.lit(1)).alias(count_col))
    parent_keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [counts[c] == parent_keys[f"_p{i}"] for i, c in enumerate(child_cols)])
    return counts.join(parent_keys, cond, "left_anti")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, nulls) for each listed column, from one scan."""
    if not columns:
        return literal_table(df.sparkSession, T.StructType.fromDDL("column_name string, nulls bigint"), [])
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "nulls")


def overlong_counts(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """(column_name, max_length, violations): non-null values longer than the limit.

    Length is counted in characters, not bytes.
    """
    if not limits:
        return literal_table(df.sparkSession, T.StructType.fromDDL(
            "column_name string, max_length int, violations bigint"), [])
    wide = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    long = wide.unpivot([], list(limits), "column_name", "violations")
    limit_map = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return long.select("column_name", limit_map[F.col("column_name")].cast("int").alias("max_length"),
                       "violations")
