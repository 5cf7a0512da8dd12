"""Stores that are used again, strict CSV loads, whole replacement, saved reports and extracts."""

from __future__ import annotations

import glob

import pytest
from conftest import RELEASE_1, RELEASE_2, make_co2, make_energy
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.plans import reports, tables, warehouse
from climaframe.plans.releases import apply_release, read_current, upsert_releases
from climaframe.sources.files import load_csv_typed, read_csv_by_name, write_csv, write_documents, write_table
from climaframe.streaming.releases import run_release_stream


def _release(spark, code, value=1.0, released=RELEASE_1):
    return make_co2(spark, [dict(country=code, iso_code=code, year=2020, coal_co2=value, released_at=released)])


def _codes(df):
    return sorted(r.iso_code for r in df.collect())


def test_later_upserts_keep_earlier_releases(spark, scratch):
    upsert_releases(spark, [_release(spark, "AAA")], f"{scratch}/s", f"{scratch}/t")
    merged = upsert_releases(spark, [_release(spark, "BBB").withColumn("added", F.lit(5))], f"{scratch}/s", f"{scratch}/t")
    assert _codes(merged) == ["AAA", "BBB"]
    assert {r.iso_code: r.added for r in merged.collect()} == {"AAA": None, "BBB": 5}


def test_a_named_batch_replaces_only_itself_even_when_empty(spark, scratch):
    store = f"{scratch}/s"
    apply_release(_release(spark, "AAA"), store, "a")
    apply_release(_release(spark, "BBB"), store, "b")
    apply_release(_release(spark, "CCC").limit(0), store, "a")
    assert _codes(read_current(spark, store)) == ["BBB"]
    with pytest.raises(ValueError):
        apply_release(_release(spark, "AAA"), store, "../elsewhere")


def test_streams_with_their_own_checkpoints_share_a_store(spark, scratch):
    store = f"{scratch}/store"
    empty = run_release_stream(spark, scratch, _release(spark, "AAA").schema, "none*", store, f"{scratch}/c0")
    assert empty.count() == 0
    for k, code in enumerate(("AAA", "BBB")):
        _release(spark, code).write.parquet(f"{scratch}/in{k}")
        current = run_release_stream(spark, f"{scratch}/in{k}", _release(spark, code).schema, "*.parquet", store,
                                     f"{scratch}/c{k + 1}")
    assert _codes(current) == ["AAA", "BBB"]


def test_any_bad_field_fails_every_action(spark, scratch):
    schema = T.StructType.fromDDL("iso_code string, ano int, v double")
    rows = [("A\nB", 1, 0.5), ("", None, None), ("x\r\ny,\"z\" ", 3, float("nan")), (None, 4, 1.0)]
    write_csv(spark.createDataFrame(rows, schema), f"{scratch}/good")
    got = {r.ano: r.iso_code for r in load_csv_typed(spark, f"{scratch}/good", schema, multi_line=True).collect()}
    assert got == {1: "A\nB", None: "", 3: "x\r\ny,\"z\" ", 4: None}
    assert {r.iso_code for r in read_csv_by_name(spark, f"{scratch}/good", schema, multi_line=True).collect()} == set(got.values())
    bad = spark.createDataFrame([("A", "1", "2"), ("B", "twenty", "3")], "iso_code string, ano string, v string")
    write_csv(bad, f"{scratch}/bad")
    loaded = load_csv_typed(spark, f"{scratch}/bad", schema)
    for action in (loaded.count, loaded.select("iso_code").collect, loaded.collect):
        with pytest.raises(Exception, match="does not parse"):
            action()


def test_a_replaced_table_keeps_no_old_year(spark, scratch):
    table = lambda year: spark.createDataFrame([("AAA", 1, 1, year, 1.0, 1.0)], (
        "iso_code string, gas_id int, fonte_poluente_id int, ano int, emissao double, emissao_cumulativa double"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(table(2000), scratch, "emissao_poluentes")
        write_table(table(2001), scratch, "emissao_poluentes")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.ano for r in spark.read.parquet(f"{scratch}/emissao_poluentes").collect()] == [2001]


def test_document_files_cover_separate_key_ranges(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.1/country_docs.parquet").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_documents(docs, f"{scratch}/docs")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = sorted(tuple(spark.read.parquet(p).agg(F.min("_id"), F.max("_id")).first())
                    for p in glob.glob(f"{scratch}/docs/*.parquet"))
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_saved_reports_and_extracts(spark, data_root, scratch):
    stored = warehouse.store_built_tables(spark, f"{data_root}/sf0.001")
    files = {"good": f"{scratch}/good.sql", "bad": f"{scratch}/bad.sql"}
    for path, text in ((files["good"], "SELECT nome\nFROM paises WHERE length(nome) > :n"), (files["bad"], "SELECT nope FROM paises")):
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
    for least in (0, 1_000):  # the second run replaces the first
        done = warehouse.run_saved_reports(spark, stored, files, f"{scratch}/out", {"n": least}).collect()
        assert {r.report: r.ok for r in done} == {"good": True, "bad": False}
    assert read_csv_by_name(spark, f"{scratch}/out/good", T.StructType.fromDDL("nome string")).count() == 0
    table = warehouse.extract_table(spark, stored, "paises", f"{scratch}/extract")
    assert table.count() == spark.read.parquet(f"{stored}/paises").count() > 0


def test_mapped_pollutants_and_temperature(spark):
    panel = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, coal_co2=2.0, cumulative_coal_co2=None,
                                  released_at=RELEASE_2)]).withColumn("land_use_change_co2", F.lit(-1.0))
    rows = tables.build_pollutant_emissions(panel, {2: ("coal_co2", None), 3: ("coal_co2", "cumulative_coal_co2"),
                                                    7: ("land_use_change_co2", None)}).collect()
    assert [(r.fonte_poluente_id, r.emissao, r.emissao_cumulativa) for r in rows] == [(2, 2.0, None), (7, -1.0, None)]
    with pytest.raises(Exception, match="no_such"):
        tables.build_pollutant_emissions(panel, {1: ("no_such", None)})


def test_energy_series_of_hand_made_countries(spark):
    year = dict(year=2020, released_at=RELEASE_1)
    energy = make_energy(spark, [
        dict(country="Same", iso_code="AAA", gdp=10.0, coal_consumption=4.0, solar_consumption=1.0, **year),
        dict(country="Same", iso_code="BBB", gdp=0.0, nuclear_consumption=3.0, **year),
        dict(country="None", iso_code="CCC", gdp=None, hydro_consumption=2.0, **year)])
    co2 = make_co2(spark, [dict(country="Same", iso_code="AAA", gdp=20.0, **year)])
    regions = spark.createDataFrame([], "country_code string, country_name string, region_code string, region_name string, "
                                        "reporting_year int, reporting_level string, headcount double")
    w = reports.Warehouse.from_inputs(co2, energy, regions)
    assert [tuple(r) for r in reports.energy_intensity_series(w).collect()] == [
        ("AAA", "Same", 2020, 5.0, 10.0, 0.5), ("AAA", "Same", 2020, 5.0, 20.0, 0.25), ("BBB", "Same", 2020, 3.0, 0.0, None)]
    assert [tuple(r) for r in reports.region_energy_series(w).collect()] == [("World", 2020, 3.0, 4.0)]
