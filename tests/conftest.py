"""Shared fixtures: a local Spark session, the test-data folder, small hand-made
panels and a comparison helper for DataFrames against DuckDB results."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from climaframe import schema as S

TABLE_VIEWS = ("co2_panel", "energy_panel", "region_map", "country_docs")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .appName("climaframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (session.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLE_VIEWS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


# ---------------------------------------------------------------------------
# Comparison
# ---------------------------------------------------------------------------


def canon(value):
    """A canonical text of a (possibly nested) value; floats to 9 significant digits."""
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return "{" + ",".join(f"{k}:{canon(v)}" for k, v in value.items()) + "}"
    if isinstance(value, (list, tuple, np.ndarray)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    if isinstance(value, float):
        # Grouping normalizes -0.0 to 0.0; the two are the same number.
        return "null" if math.isnan(value) else f"{value + 0.0:.9g}"
    if value is None or value is pd.NaT or value is pd.NA:
        return "null"
    return str(value)


def normalized(df: pd.DataFrame, ordered: bool) -> list[tuple]:
    rows = [tuple(canon(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return rows if ordered else sorted(rows)


def assert_same(spark_df: DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = normalized(got, ordered), normalized(expected, ordered)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: {x} != {y}"


# ---------------------------------------------------------------------------
# Hand-made raw panels
# ---------------------------------------------------------------------------

# Columns the raw emissions panel carries beyond the used ones (a sample of the
# published derived columns, which no job reads).
CO2_EXTRA = ("co2", "co2_per_capita")

CO2_RAW_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("iso_code", T.StringType()),
     T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in (*S.CO2_MEASURES, *CO2_EXTRA)]
    + [T.StructField("released_at", T.TimestampNTZType())])

ENERGY_RAW_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("iso_code", T.StringType()),
     T.StructField("year", T.IntegerType()), T.StructField("population", T.DoubleType()),
     T.StructField("gdp", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in S.ENERGY_MEASURES]
    + [T.StructField("released_at", T.TimestampNTZType())])

REGION_MAP_SCHEMA = ("country_code string, country_name string, region_code string, "
                     "region_name string, reporting_year int, reporting_level string, headcount double")

RELEASE_1 = datetime(2021, 3, 1, 12, 0, 0)
RELEASE_2 = datetime(2022, 6, 1, 8, 30, 0, 123456)


def make_rows(schema: T.StructType, rows: list[dict]) -> list[tuple]:
    out = []
    for r in rows:
        full = {"released_at": RELEASE_1, **r}
        out.append(tuple(full.get(f.name) for f in schema.fields))
    return out


def make_co2(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_rows(CO2_RAW_SCHEMA, rows), CO2_RAW_SCHEMA)


def make_energy(spark: SparkSession, rows: list[dict], drop: tuple[str, ...] = ()) -> DataFrame:
    df = spark.createDataFrame(make_rows(ENERGY_RAW_SCHEMA, rows), ENERGY_RAW_SCHEMA)
    return df.drop(*drop) if drop else df


def make_region_map(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    full = [(*r, 2019, "national", 0.1) for r in rows]
    return spark.createDataFrame(full, REGION_MAP_SCHEMA)


@pytest.fixture
def small_inputs(spark):
    """The hand-made panels: two regions, four countries, one aggregate with no code."""
    region_map = make_region_map(spark, [
        ("AAA", "Aland", "RG1", "Region One"),
        ("AAA", "Aland", "RG1", "Region One"),
        ("BBB", "Bland", "RG1", "Region One"),
        ("ZZZ", "Zland", "REGION2", "Region Two"),
    ])
    co2 = make_co2(spark, [
        dict(country="Aland", iso_code="AAA", year=2010, population=100.0, gdp=1000.0,
             coal_co2=10.0, cumulative_coal_co2=10.0, oil_co2=5.0, cumulative_oil_co2=5.0),
        dict(country="Aland", iso_code="AAA", year=2020, population=101.0, gdp=2000.0,
             coal_co2=6.0, cumulative_coal_co2=16.0, oil_co2=4.0),
        dict(country="Bland", iso_code="BBB", year=2010, population=50.0,
             coal_co2=1.0, cumulative_coal_co2=1.0),
        dict(country="Bland", iso_code="BBB", year=2020,
             coal_co2=3.0, cumulative_coal_co2=4.0, oil_co2=-0.5, cumulative_oil_co2=-0.5),
        dict(country="Cland", iso_code="CCC", year=2020, population=10.0, gdp=300.0,
             coal_co2=2.0, cumulative_coal_co2=2.0),
        dict(country="Globe", iso_code=None, year=2020, population=999.0, gdp=999.0,
             coal_co2=99.0, cumulative_coal_co2=99.0, oil_co2=99.0, cumulative_oil_co2=99.0),
    ])
    energy = make_energy(spark, [
        dict(country="Aland Alt", iso_code="AAA", year=2010, population=101.0, gdp=1000.0),
        dict(country="Aland Alt", iso_code="AAA", year=2020, population=102.0, gdp=2000.0,
             hydro_consumption=8.0, hydro_electricity=3.0, coal_consumption=2.0,
             coal_production=7.0, nuclear_consumption=100.0),
        dict(country="Bland", iso_code="BBB", year=2020, hydro_electricity=9.0, coal_consumption=4.0),
        dict(country="Dland", iso_code="DDD", year=2020, population=5.0, nuclear_consumption=6.0),
    ])
    return co2, energy, region_map


def _nan_safe(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def collect_set(df: DataFrame) -> set[tuple]:
    """Rows as a set; NaN is replaced by a marker, since NaN never equals itself in Python."""
    return {tuple(_nan_safe(v) for v in r) for r in df.collect()}


def explain_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
