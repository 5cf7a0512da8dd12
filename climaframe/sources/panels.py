"""Reading the raw panels by column name.

The raw panels are wide and release-versioned; jobs find their columns by name
(never by position), type them as declared and turn NaN into null.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.functions import nan_as_null, nan_to_null_all, typed_null
from climaframe.operators.versions import latest_versions


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _typed(name: str, dtype: T.DataType):
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = nan_as_null(col.cast(dtype))
    return col.cast(dtype).alias(name)


def select_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by exact name, typed as declared; NaN becomes null.

    Raises MissingColumnsError naming every absent column.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")
    return df.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def ingest_co2_panel(raw: DataFrame) -> DataFrame:
    """The emissions panel's used columns, by name; every column is mandatory."""
    return select_declared(raw, S.CO2_INGEST_SCHEMA)


def ingest_energy_panel(raw: DataFrame) -> DataFrame:
    """The energy panel's used columns, tolerating absent optional source columns.

    A missing ``<source>_consumption`` removes that source: its consumption,
    electricity and production come out null.  A missing electricity or
    production column comes out null.  Each gap is reported with a warning.
    No consumption column at all is an error.
    """
    present = set(raw.columns)
    missing_required = [c for c in S.ENERGY_REQUIRED if c not in present]
    if missing_required:
        raise MissingColumnsError(f"energy panel lacks required columns: {', '.join(missing_required)}")
    consumption = [S.energy_consumption_column(p) for _, _, p, _ in S.ENERGY_SOURCES]
    if not any(c in present for c in consumption):
        raise MissingColumnsError("energy panel has no consumption column")

    available: dict[str, bool] = {}
    for _, name, prefix, has_production in S.ENERGY_SOURCES:
        cons = S.energy_consumption_column(prefix)
        source_kept = cons in present
        if not source_kept:
            warnings.warn(f"energy panel: {cons} missing; source {name} is left out", stacklevel=2)
        available[cons] = source_kept
        related = [S.energy_electricity_column(prefix)]
        if has_production:
            related.append(S.energy_production_column(prefix))
        for column in related:
            if source_kept and column not in present:
                warnings.warn(f"energy panel: {column} missing; filled with null", stacklevel=2)
            available[column] = source_kept and column in present

    out = []
    for f in S.ENERGY_INGEST_SCHEMA.fields:
        if f.name in available and not available[f.name]:
            out.append(typed_null(f.dataType).alias(f.name))
        else:
            out.append(_typed(f.name, f.dataType))
    return raw.select(*out)


def current_rows(raw: DataFrame) -> DataFrame:
    """A panel's current rows: per (iso_code, year), both non-null, the distinct
    rows with the latest ``released_at``, NaN counted as null.

    Rows are compared whole, over every column of the panel.
    """
    return latest_versions(nan_to_null_all(raw), ("iso_code", "year"), "released_at")


def used_columns(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` that the panel has, and ``_others``, a digest of all its other columns.

    NaN becomes null. Rows that differ only in unused columns stay apart by the digest, so whole rows
    can be compared without carrying every column along. A missing column counts as null.
    """
    clean = nan_to_null_all(raw)
    used = [c for c in clean.columns if c in schema.fieldNames()]
    # The hash skips nulls, so each value is hashed with its column's name.
    others = [part for c in sorted(set(clean.columns) - set(used))
              for part in (F.when(F.col(c).isNotNull(), F.lit(c)), F.col(c))]
    return clean.select(*used, (F.xxhash64(*others) if others else F.xxhash64(F.lit(None))).alias("_others"))


def current_co2(raw_co2: DataFrame) -> DataFrame:
    """Current rows of the emissions panel, reduced to the used columns."""
    return ingest_co2_panel(latest_versions(used_columns(raw_co2, S.CO2_INGEST_SCHEMA)))


def current_energy(raw_energy: DataFrame) -> DataFrame:
    """Current rows of the energy panel, reduced to the used columns."""
    return ingest_energy_panel(latest_versions(used_columns(raw_energy, S.ENERGY_INGEST_SCHEMA)))
