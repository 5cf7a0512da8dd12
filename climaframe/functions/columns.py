"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cut(col: str | Column, length: int) -> Column:
    """First ``length`` characters (code points, not bytes) of a value as text.

    A ``varchar(n)`` cast would not shorten the value, so the cut is explicit.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, length)


def nan_as_null(col: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column, keeping column order."""
    floating = (T.DoubleType, T.FloatType)
    return df.select(*[
        nan_as_null(f.name).cast(f.dataType).alias(f.name) if isinstance(f.dataType, floating)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def typed_null(dtype: str | T.DataType) -> Column:
    return F.lit(None).cast(dtype)


def sparse_json(*cols: str) -> Column:
    """A JSON object holding only the non-null members among ``cols``.

    ``to_json`` omits null struct fields, which is exactly the sparse record.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def literal_table(spark: SparkSession, schema: T.StructType, rows) -> DataFrame:
    """A small constant table built from literals on the JVM side.

    Unlike ``createDataFrame`` of Python rows, no Python worker is involved and
    the optimizer folds it into a local relation that joins can broadcast.
    """
    rows = list(rows)
    if not rows:
        return spark.range(0).select(*[typed_null(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
