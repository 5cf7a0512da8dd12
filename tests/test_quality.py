"""Constraint checks: a clean warehouse passes and each seeded fault is found."""

from __future__ import annotations

import pytest
from conftest import make_co2
from pyspark.sql import functions as F

from climaframe import schema as S
from climaframe.operators.quality import duplicate_keys, null_counts, orphan_keys, overlong_counts
from climaframe.plans.audits import running_total_breaks
from climaframe.plans.validation import (
    build_warehouse_tables,
    constraint_report,
    domain_report,
    not_null_report,
)


def _violations(tables):
    return {(r["check"], r["table_name"], r["columns"]): r["violations"]
            for r in constraint_report(tables).collect()}


@pytest.fixture
def tables(small_inputs):
    return build_warehouse_tables(*small_inputs)


def test_clean_warehouse_reports_every_constraint_with_zero(tables):
    found = _violations(tables)
    n_pk = len(S.WAREHOUSE_TABLES)
    n_fk = sum(len(t.foreign_keys) for t in S.WAREHOUSE_TABLES)
    n_nn = sum(len(t.not_null_columns) for t in S.WAREHOUSE_TABLES)
    n_dm = sum(len(t.limited_columns) for t in S.WAREHOUSE_TABLES)
    assert (n_pk, n_fk) == (13, 14)
    assert len(found) == n_pk + n_fk + n_nn + n_dm
    assert set(found.values()) == {0}
    assert ("primary_key", "emissao_poluentes", "iso_code,gas_id,fonte_poluente_id,ano") in found


def test_disagreeing_gdp_breaks_the_key(tables, spark):
    extra = spark.createDataFrame([("AAA", 2020, 1.0)], "iso_code string, ano int, pib double")
    tables = {**tables, "indicadores_economicos": tables["indicadores_economicos"].unionByName(extra)}
    assert _violations(tables)[("primary_key", "indicadores_economicos", "iso_code,ano")] == 2


def test_unknown_code_and_long_code_break_reference_and_domain(small_inputs, spark):
    co2, energy, region_map = small_inputs
    co2 = co2.unionByName(make_co2(spark, [
        dict(country="Long", iso_code="ABCDE", year=2020, population=5.0,
             coal_co2=1.0, cumulative_coal_co2=1.0)]))
    found = _violations(build_warehouse_tables(co2, energy, region_map))
    assert found[("foreign_key", "emissao_poluentes", "iso_code")] == 1
    assert found[("foreign_key", "demografia", "iso_code")] == 1
    assert found[("domain", "demografia", "iso_code")] == 1
    assert found[("domain", "emissao_poluentes", "iso_code")] == 0


def test_null_country_name_breaks_not_null(tables):
    tables = {**tables, "paises": tables["paises"].withColumn(
        "nome", F.when(F.col("iso_code") == "AAA", F.lit(None)).otherwise(F.col("nome")))}
    nn = {(r["table_name"], r["column_name"]): r["nulls"] for r in not_null_report(tables).collect()}
    assert nn[("paises", "nome")] == 1
    assert all(v == 0 for k, v in nn.items() if k != ("paises", "nome"))


def test_domain_report_lists_limits(tables):
    rows = {(r["table_name"], r["column_name"]): r["max_length"] for r in domain_report(tables).collect()}
    assert rows[("emissao_poluentes", "iso_code")] == 50
    assert rows[("paises", "nome")] == 50
    assert ("emissao_comercio", "iso_code") not in rows
    assert len(rows) == 14


def test_generic_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2)], "k string, v int")
    assert {tuple(r) for r in duplicate_keys(df, ["k", "v"]).collect()} == {("a", 1, 2)}
    parent = spark.createDataFrame([("a",)], "k string")
    assert {tuple(r) for r in orphan_keys(df, ["k"], parent, ["k"]).collect()} == {("b", 1)}
    assert {tuple(r) for r in null_counts(df, ["k", "v"]).collect()} == {("k", 1), ("v", 1)}
    # Length counts characters, not UTF-8 bytes.
    text = spark.createDataFrame([("ÅÅÅÅ",), ("abcde",)], "s string")
    assert overlong_counts(text, {"s": 4}).collect()[0]["violations"] == 1


def test_running_totals_are_compared_with_every_fact_of_the_year_before(spark):
    facts = spark.createDataFrame([
        ("AAA", 1, 2000, 5.0, 10.0), ("AAA", 1, 2001, 2.0, 12.0), ("AAA", 1, 2002, 2.0, 15.0),  # rises by 3, not 2
        ("AAA", 1, 2004, 1.0, 99.0),  # no year before
        ("AAA", 2, 2003, 1.0, 50.0), ("BBB", 1, 2003, 1.0, 50.0),  # other source, other code
        ("CCC", 1, 2000, 1.0, 4.0), ("CCC", 1, 2000, 1.0, 6.0), ("CCC", 1, 2001, 1.0, 5.0),  # two facts for one year
        (None, 1, 2000, 1.0, 1.0), (None, 1, 2001, 1.0, 9.0), ("DDD", 1, None, 1.0, 9.0),
    ], "iso_code string, fonte_poluente_id int, ano int, emissao double, emissao_cumulativa double")
    assert sorted(map(tuple, running_total_breaks(facts).collect())) == [
        ("AAA", 1, 2002, 2.0, 15.0, 1.0), ("CCC", 1, 2001, 1.0, 5.0, -2.0)]
    assert running_total_breaks(facts.limit(0)).count() == 0
