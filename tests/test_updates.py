"""Published versions, the current panel in buckets, document updates, audits and CSV faults."""

from __future__ import annotations

import os
import re
from collections import Counter
from datetime import datetime

import pytest
from conftest import RELEASE_1, RELEASE_2, collect_set, explain_text, make_co2
from pyspark.sql import functions as F

from climaframe import schema as S
from climaframe.operators.similarity import most_similar_names, similar_names
from climaframe.plans import document_updates as U
from climaframe.plans import quarantine as Q
from climaframe.plans import warehouse as W
from climaframe.plans.document_audit import document_differences
from climaframe.plans.documents import documents_from_inputs
from climaframe.plans.releases import merge_releases, read_panel, update_panel
from climaframe.plans.validation import build_warehouse_tables, constraint_report
from climaframe.sources.files import csv_faults, load_csv_checked, load_csv_typed, read_csv_by_name, read_warehouse, write_csv
from climaframe.sources.panels import current_co2, read_input
from climaframe.streaming.releases import release_stream_ingest_job


def test_a_quarantined_country_takes_its_facts_along(spark, scratch, small_inputs):
    built = W.materialize_warehouse(*small_inputs, f"{scratch}/staging")
    # AAA refers to no region, BBB is there twice, and one GDP value breaks the key of its table.
    built["paises"] = (built["paises"].withColumn("regiao_code", F.when(F.col("iso_code") == "AAA", "NONE").otherwise(F.col("regiao_code")))
                       .unionByName(built["paises"].where("iso_code = 'BBB'")))
    gdp = built["indicadores_economicos"]
    built["indicadores_economicos"] = gdp.unionByName(gdp.where("iso_code = 'CCC'").withColumn("pib", F.lit(1.0)))
    report = {r.table_name: tuple(r)[1:] for r in Q.quarantine_load(built, f"{scratch}/w").collect()}
    assert report["paises"] == (5, 2, 3)
    assert report["emissao_poluentes"][1] == built["emissao_poluentes"].where("iso_code not in ('AAA', 'BBB')").count()
    published = read_warehouse(spark, f"{scratch}/w")
    assert constraint_report(published).where("violations > 0").count() == 0
    broken = {(r.iso_code, tuple(r.broken)) for r in Q.read_quarantine(spark, f"{scratch}/w", "paises").collect()}
    assert broken == {("AAA", ("foreign_key(regiao_code)",)), ("BBB", ("primary_key(iso_code)",))}
    gdp_broken = {(r.iso_code, tuple(r.broken)) for r in Q.read_quarantine(spark, f"{scratch}/w", "indicadores_economicos").collect()}
    assert gdp_broken == {("AAA", ("foreign_key(iso_code)",)), ("CCC", ("primary_key(iso_code,ano)",))}


def pollutant_facts(spark, rows):
    return spark.createDataFrame([(iso, 1, source, 2000, value, total) for iso, source, value, total in rows],
                                 S.TABLES["emissao_poluentes"].spark_schema)


def test_only_country_years_in_doubt_are_looked_at_row_by_row(spark, small_inputs):
    table = S.TABLES["emissao_poluentes"]
    old = pollutant_facts(spark, [("AAA", 1, 1.0, None), ("AAA", 2, 2.0, 2.0), ("BBB", 1, 1.0, None), ("BBB", 2, 2.0, 2.0),
                                  (None, 1, 1.0, 1.0), ("CCC", 1, 1.0, 1.0), ("CCC", 1, 1.0, 1.0)])
    # BBB's value moves to the other column; CCC has one of two equal rows less; a null country gets a repeated key.
    new = pollutant_facts(spark, [("AAA", 2, 2.0, 2.0), ("AAA", 1, 1.0, None), ("BBB", 1, None, 1.0), ("BBB", 2, 2.0, 2.0),
                                  (None, 1, 1.0, 1.0), (None, 1, 3.0, 1.0), ("CCC", 1, 1.0, 1.0)])
    sides = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    assert {r.iso_code for r in Q.changed_groups(table, sides).collect()} == {"BBB", "CCC", None}
    assert {r.iso_code for r in Q.crowded_groups(table, old).collect()} == {"CCC"}
    assert {r.iso_code for r in Q.crowded_groups(table, new).collect()} == {None}
    built = build_warehouse_tables(*small_inputs)
    changes = {r.table_name: tuple(r)[1:] for r in
               Q.version_changes(built | {table.name: old}, built | {table.name: new}).collect()}
    assert changes.pop(table.name) == (7, 7, 2, 2)
    assert all(before == after and not added + removed for before, after, added, removed in changes.values())


def test_repeated_fact_keys_are_quarantined(spark, scratch, small_inputs):
    built = W.materialize_warehouse(*small_inputs, f"{scratch}/staging")
    facts = built["emissao_poluentes"]
    one = facts.orderBy("iso_code", "ano", "fonte_poluente_id").limit(1)
    built["emissao_poluentes"] = facts.unionByName(one.withColumn("emissao", F.lit(-1.0)))
    report = {r.table_name: tuple(r)[1:] for r in Q.quarantine_load(built, f"{scratch}/w").collect()}
    assert report["emissao_poluentes"] == (facts.count() + 1, facts.count() - 1, 2)


def test_a_panel_in_part_files_streams_like_one_file(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    read_input(spark, folder, "co2_panel").repartition(3).write.parquet(f"{scratch}/co2_panel.parquet")
    assert collect_set(release_stream_ingest_job(spark, scratch)) == collect_set(release_stream_ingest_job(spark, folder))


def _docs(df):
    return {r["_id"]: r for r in df.collect()}


def test_document_updates_equal_a_full_build(spark, scratch, small_inputs, monkeypatch):
    co2, energy, region_map = small_inputs
    others = spark.createDataFrame([("OLD", "Old", None, [(2000, "Oil", 2.0), (1999, "Oil", None)], [], []),
                                    ("AAA", "Replaced", None, [], [], [])], S.DOCUMENT_SCHEMA)
    U.replace_documents(others, scratch)
    # A superseded value, a revised name that sorts first, an aggregate's long code and a new country.
    newer = make_co2(spark, [
        dict(country="Aalandia", iso_code="AAA", year=2010, coal_co2=1.0, cumulative_coal_co2=1.0, released_at=RELEASE_2),
        dict(country="Eland", iso_code="EEE", year=2020, gdp=5.0, released_at=RELEASE_2),
        dict(country="Bloc", iso_code="BBB_X", year=2020, coal_co2=9.0, cumulative_coal_co2=9.0, released_at=RELEASE_2)])
    expected = _docs(documents_from_inputs(co2.unionByName(newer), energy, region_map)) | {"OLD": others.first()}
    U.merge_country_releases(newer, energy.limit(0), region_map, scratch)
    with monkeypatch.context() as stop:  # a stop before the documents are written
        stop.setattr(U, "replace_documents", lambda *_: (_ for _ in ()).throw(RuntimeError))
        with pytest.raises(RuntimeError):
            U.merge_country_releases(co2, energy, region_map, scratch)
    for _ in range(2):
        U.merge_country_releases(co2, energy, region_map, scratch)
        assert _docs(U.read_stored_documents(spark, scratch)) == expected


def _in_plan(df, pattern):
    """How often the plan has ``pattern``, with no join side small enough to broadcast."""
    session = df.sparkSession
    before = session.conf.get("spark.sql.autoBroadcastJoinThreshold")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return len(re.findall(pattern, explain_text(df.select("*"))))
    finally:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffles_of(df, column):
    return _in_plan(df, rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#")


def test_whole_rows_are_shuffled_once_to_find_the_current_ones(small_inputs):
    assert _shuffles_of(merge_releases(small_inputs[0]), "co2_per_capita") == 1


def test_unused_columns_keep_rows_apart_without_being_shuffled(spark):
    row = dict(country="A", iso_code="AAA", year=2020, coal_co2=1.0, cumulative_coal_co2=1.0)
    rows = make_co2(spark, [{**row, "co2": 1.0}, {**row, "co2_per_capita": 1.0}, {**row, "co2": float("nan")}, row, row])
    assert current_co2(rows).count() == 3
    assert _shuffles_of(current_co2(rows), "co2_per_capita") == 0


def test_document_differences_against_counting(spark):
    # Made-up documents: moved elements, repeats, nulls in turn, missing documents and equal ones.
    def doc(key, nome="N", regiao=("R", "North"), emissoes=(), pib=()):
        return key, nome, regiao, list(emissoes), [], list(pib)

    coal, oil = (2020, "Coal", 1.0), (2020, "Oil", None)
    stored = [doc("same", emissoes=[coal, oil]), doc("count", emissoes=[coal] * 3), doc("gone", pib=[(2020, 1.0)]),
              doc("null", regiao=(None, "R")), doc("name", nome="a "), *[doc(f"d{n}") for n in range(50)]]
    warehouse = [doc("same", emissoes=[oil, coal]), doc("count", emissoes=[coal, oil]), doc("new", nome="X", regiao=None),
                 doc("null", regiao=("R", None)), doc("name", nome="A"), *[doc(f"d{n}") for n in range(50)]]
    expected = set()
    both = [{d[0]: d for d in side} for side in (stored, warehouse)]
    for key in both[0] | both[1]:
        for n, part in enumerate(("nome", "regiao", "emissoes", "energia", "pib"), 1):
            a, b = (Counter((v if isinstance(v, list) else [v] * (v is not None)) if (v := side.get(key, [None] * 6)[n]) is not None else [])
                    for side in both)
            if a != b:
                expected.add((key, part, (a - b).total(), (b - a).total()))
    frames = [spark.createDataFrame(side, S.DOCUMENT_SCHEMA) for side in (stored, warehouse)]
    for groups in (1, 16):
        assert {tuple(r) for r in document_differences(*frames, groups=groups).collect()} == expected
    # The values of each part are dealt out once, by document and value.
    assert len(re.findall(r"hashpartitioning\(_id#\d+, [^\d]", explain_text(document_differences(*frames)))) == 5


def test_faulty_csv_loads_nothing_and_lists_every_bad_field(spark, scratch):
    os.makedirs(f"{scratch}/in")
    lines = {"a": ["Aland,2020,1.5", "Bland,,NaN", "Cland,-3,Infinity"], "b": ["Dland,2020.5,x", "Eland,2 p,", '"F, land",7,1d']}
    for name, rows in lines.items():
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8") as file:
            file.write("\n".join(["name,year,value", *rows]) + "\n")
    schema = spark.createDataFrame([], "name string, year int, value double").schema
    got = load_csv_checked(spark, f"{scratch}/in", schema, f"{scratch}/out", ["name"]).collect()
    assert {(r.file[-5:], *r[1:]) for r in got} == {("b.csv", "Dland", "year", "2020.5"), ("b.csv", "Dland", "value", "x"),
                                                    ("b.csv", "Eland", "year", "2 p"), ("b.csv", "F, land", "value", "1d")}
    assert not os.path.exists(f"{scratch}/out")
    assert load_csv_checked(spark, f"{scratch}/in/a.csv", schema, f"{scratch}/out").count() == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 3
    assert csv_faults(spark, f"{scratch}/in/a.csv", schema).count() == 0


def test_large_csv_files_are_split_and_line_breaks_never_misread(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).select(F.concat(F.lit("name "), "id").alias("name"), F.col("id").cast("double").alias("value"))
    write_csv(rows, f"{scratch}/big")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        parts = load_csv_typed(spark, f"{scratch}/big", rows.schema)
        assert parts.rdd.getNumPartitions() > 5 and parts.agg(F.sum("value")).first()[0] == 50_000 * 49_999 / 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    broken = spark.createDataFrame([("two\nlines", 1.0)], rows.schema)
    write_csv(broken, f"{scratch}/breaks")
    assert read_csv_by_name(spark, f"{scratch}/breaks", rows.schema, multi_line=True).collect() == broken.collect()
    with pytest.raises(Exception):
        read_csv_by_name(spark, f"{scratch}/breaks", rows.schema).select("value").collect()


@pytest.mark.parametrize("least", [0.2, 0.5, 1.0])
def test_similar_names_equal_a_comparison_of_all_pairs(spark, least):
    names = ["guinea", "guinea-bissau", "equatorial guinea", "papua new guinea", "niger", "nigeria", "côte d'ivoire", "ab", "",
             "republic of korea", "korea, republic of", "dominica", "dominican republic", "aaaaaa", "aaa"]
    other = [*names[3:], "new guinea", "the niger", "coté d'ivoire"]

    def grams(name):
        return {name[i:i + 3] for i in range(len(name) - 2)}

    expected = {(a, b, len(grams(a) & grams(b)) / len(grams(a) | grams(b))) for a in names for b in other if grams(a) and grams(b)}
    frames = [spark.createDataFrame([(n,) for n in side], "name string") for side in (names, other)]
    assert collect_set(similar_names(*frames, least)) == {p for p in expected if p[2] >= least}


def test_the_most_similar_name_is_found_without_sorting_pairs(spark):
    left = spark.createDataFrame([("guinea",), ("abcd",), ("xyz",)], "name string")
    right = spark.createDataFrame([("new guinea", 3), ("the guinea", 2), ("niger", 1), ("abce", 9), ("abcf", 8)], "name string, place long")
    assert collect_set(most_similar_names(left, right, 0.3)) == {("guinea", 2, 0.5), ("abcd", 8, 1 / 3)}
    assert "SortAggregate" not in explain_text(similar_names(left, right, 0.3))


def test_temperature_change_values(spark):
    from climaframe.plans.tables import build_temperature_change

    rows = spark.createDataFrame([("AAA", 2020, 0.25), ("AAA", 2021, None), ("BBB", 2020, 0.0)],
                                 "iso_code string, year int, temperature_change_from_co2 double")
    assert collect_set(build_temperature_change(rows)) == {("AAA", 1, 2020, 0.25), ("BBB", 1, 2020, 0.0)}


def test_late_older_rows_never_enter_the_current_panel(spark, scratch):
    old = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, coal_co2=1.0, released_at=datetime(2020, 1, 1))])
    new = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, coal_co2=2.0, released_at=RELEASE_1)])
    for batch in (new, old):
        update_panel(batch, scratch)
    assert [r.coal_co2 for r in read_panel(spark, scratch).collect()] == [2.0]
