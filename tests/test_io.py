"""Sources and sinks: CSV round trips, typed bulk loads, document collections,
warehouse refresh and report exports."""

from __future__ import annotations

import os

import pytest
from conftest import collect_set, explain_text, make_co2
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.plans import tables as TB
from climaframe.plans import warehouse as W
from climaframe.plans.documents import document_lookup
from climaframe.sources.files import (
    load_csv_typed,
    read_csv_by_name,
    read_documents,
    read_warehouse,
    write_csv,
    write_documents,
)
from climaframe.sources.panels import ingest_co2_panel, read_input


def test_csv_round_trip_keeps_text_nan_and_microseconds(spark, scratch):
    # Made-up names exercising accents, quotes, commas, padding and the text NA.
    co2 = make_co2(spark, [
        dict(country='São "Tomé", Príncipe ', iso_code="NA", year=2000, coal_co2=float("nan")),
        dict(country=" The Ålands", iso_code=None, year=None, gas_co2=-0.25),
        dict(country="", iso_code="AAA", year=1999, cement_co2=1e-12),
    ])
    path = f"{scratch}/panel"
    write_csv(co2, path)
    back = ingest_co2_panel(read_csv_by_name(spark, path, S.CO2_INGEST_SCHEMA))
    assert collect_set(back) == collect_set(ingest_co2_panel(co2))


def test_csv_read_selects_by_name_not_position(spark, scratch):
    df = spark.createDataFrame([("x", 1.5, "2020")], "extra string, gdp double, year string")
    path = f"{scratch}/wide"
    write_csv(df, path)
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("gdp", T.DoubleType())])
    assert read_csv_by_name(spark, path, schema).collect()[0] == (2020, 1.5)


def test_typed_load_by_position_and_failfast(spark, scratch, small_inputs):
    from climaframe.sources.panels import current_co2

    facts = TB.build_pollutant_emissions(current_co2(small_inputs[0]))
    path = f"{scratch}/facts"
    write_csv(facts, path)
    schema = S.TABLES["emissao_poluentes"].spark_schema
    assert collect_set(load_csv_typed(spark, path, schema)) == collect_set(facts)

    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("iso_code,gas_id,fonte_poluente_id,ano,emissao,emissao_cumulativa\n")
        fh.write("AAA,1,2,2020,1.0,1.0\n")
        fh.write("AAA,1,2,twenty,1.0,1.0\n")
    with pytest.raises(Exception):
        load_csv_typed(spark, bad, schema).collect()


def test_document_sink_replaces_collection(spark, scratch, data_root):
    docs = read_input(spark, os.path.join(data_root, "odd"), "country_docs")
    path = f"{scratch}/docs"
    write_documents(docs.withColumn("_id", F.concat(F.lit("OLD_"), "_id")), path)
    write_documents(docs, path)
    stored = read_documents(spark, path)
    assert stored.schema == S.DOCUMENT_SCHEMA
    assert sorted(stored.collect()) == sorted(docs.collect())


def test_document_lookup_filter_reaches_scan(spark, scratch, data_root):
    docs = read_input(spark, os.path.join(data_root, "sf0.01"), "country_docs")
    path = f"{scratch}/docs"
    write_documents(docs, path)
    plan = explain_text(document_lookup(read_documents(spark, path), "UWFL"))
    assert "PushedFilters: [IsNotNull(_id), EqualTo(_id,UWFL)]" in plan


def test_refresh_writes_nothing_when_a_check_fails(spark, scratch, small_inputs):
    co2, energy, region_map = small_inputs
    target = f"{scratch}/warehouse"
    # A second GDP value for AAA in 2020 breaks the key of indicadores_economicos.
    energy_bad = energy.withColumn("gdp", F.when((F.col("iso_code") == "AAA") & (F.col("year") == 2020),
                                                 F.lit(2500.0)).otherwise(F.col("gdp")))
    summary = {r["table_name"]: r for r in W.refresh_warehouse(co2, energy_bad, region_map, target).collect()}
    assert summary["indicadores_economicos"]["violations"] == 2
    assert not any(r["written"] for r in summary.values())
    assert not os.path.exists(target)


def test_refresh_writes_all_tables_when_clean(spark, scratch, small_inputs):
    target = f"{scratch}/warehouse"
    rows = W.refresh_warehouse(*small_inputs, target).collect()
    assert len(rows) == 13 and all(r["written"] for r in rows) and sum(r["violations"] for r in rows) == 0
    stored = read_warehouse(spark, target)
    counts = {r["table_name"]: r["rows"] for r in rows}
    assert {n: df.count() for n, df in stored.items()} == counts
    assert counts["emissao_poluentes"] == 7 and counts["mudanca_temperatura"] == 0
    again = W.refresh_warehouse(*small_inputs, target).collect()
    assert again == rows


def test_report_export_round_trip_and_failure(spark, scratch, small_inputs):
    from climaframe.plans import reports as R

    w = R.Warehouse.from_inputs(*small_inputs)
    reports = W.warehouse_reports(w)
    reports["broken"] = lambda: w.pollutant.select(F.col("no_such_column"))
    result = {r["report"]: r for r in W.export_reports(spark, reports, scratch).collect()}
    assert result["broken"]["ok"] is False and result["broken"]["rows"] is None
    assert result["emissions_by_country"]["rows"] == 3 and result["emission_reduction"]["ok"]
    back = read_csv_by_name(spark, f"{scratch}/emissions_by_country", R.emissions_by_country(w).schema)
    assert back.collect() == R.emissions_by_country(w).collect()
