"""The nested country documents and the reports over them."""

from __future__ import annotations

import pytest
from conftest import collect_set
from pyspark.sql import functions as F

from climaframe.plans import documents as DOC
from climaframe.plans import reports as R
from climaframe.plans import tables as TB
from climaframe.sources.panels import current_co2


@pytest.fixture
def docs(small_inputs):
    return DOC.documents_from_inputs(*small_inputs)


def test_document_array_sizes_and_empty_arrays(docs):
    profile = {r["_id"]: (r["n_emissoes"], r["n_energia"], r["n_pib"])
               for r in DOC.document_profile(docs).collect()}
    assert profile == {"AAA": (3, 3, 2), "BBB": (3, 1, 0), "CCC": (1, 0, 1), "DDD": (0, 1, 0)}
    ddd = docs.where(F.col("_id") == "DDD").first()
    assert ddd["emissoes"] == [] and ddd["pib"] == []
    assert ddd["regiao"]["regiao_code"] == "WLD" and ddd["regiao"]["nome"] == "World"


def test_arrays_sorted_by_year_source_value(docs):
    aaa = docs.where(F.col("_id") == "AAA").first()
    keys = [(e["ano"], e["fonte_poluente"], e["emissao"]) for e in aaa["emissoes"]]
    assert keys == sorted(keys) == [(2010, "Coal", 10.0), (2010, "Oil", 5.0), (2020, "Coal", 6.0)]


def test_unknown_region_code_is_named_world(spark):
    countries = spark.createDataFrame([("AAA", "XX", "A")], "iso_code string, regiao_code string, nome string")
    regions = spark.createDataFrame([("WLD", "World")], "regiao_code string, nome string")
    empty_e = spark.createDataFrame([], "iso_code string, ano int, emissao double, fonte_poluente_id int, "
                                        "fonte_poluente string")
    empty_g = spark.createDataFrame([], "iso_code string, ano int, consumo double, fonte_energia_id int, "
                                        "fonte_energia string")
    empty_p = spark.createDataFrame([], "iso_code string, ano int, pib double")
    (doc,) = DOC.build_country_documents(countries, regions, empty_e, empty_g, empty_p).collect()
    assert tuple(doc["regiao"]) == ("XX", "World")


def test_unnesting_documents_gives_back_the_facts(docs, small_inputs):
    co2, energy, region_map = small_inputs
    facts = DOC.extract_emissions(TB.build_pollutant_emissions(current_co2(co2)), TB.build_lookups(co2.sparkSession))
    known = facts.join(TB.build_countries(co2, energy, region_map).select("iso_code"), "iso_code", "left_semi")
    flat = DOC.document_unnest(docs).select(F.col("_id").alias("iso_code"), "ano", "fonte_poluente", "emissao")
    assert collect_set(flat) == collect_set(known.select("iso_code", "ano", "fonte_poluente", "emissao"))


def test_document_reports_equal_warehouse_reports(docs, small_inputs):
    w = R.Warehouse.from_inputs(*small_inputs)
    assert DOC.doc_emission_trend(docs, "AAA").collect() == R.emission_trend(w, "AAA").collect()
    assert DOC.doc_top_emitters(docs, k=5).collect() == R.emissions_by_country(w).limit(5).collect()
    assert DOC.doc_energy_mix(docs).collect() == R.energy_mix(w).collect()
    assert DOC.doc_emissions_by_region(docs).collect() == R.emissions_by_region(w).collect()
    assert DOC.doc_emission_reduction(docs).collect() == R.emission_reduction(w).collect()


def test_document_region_series_matches_a_brute_force_and_the_warehouse(docs, small_inputs):
    expected: dict[tuple, float] = {}
    for doc in docs.collect():
        for e in doc["emissoes"]:
            key = (doc["regiao"]["nome"], e["ano"])
            expected[key] = expected.get(key, 0.0) + e["emissao"]
    got = [tuple(r) for r in DOC.document_region_series(docs).collect()]
    assert got == sorted((k[0], k[1], v) for k, v in expected.items())
    assert got == [("Region One", 2010, 16.0), ("Region One", 2020, 8.5), ("World", 2020, 2.0)]
    warehouse = R.Warehouse.from_inputs(*small_inputs)
    assert got == [tuple(r) for r in R.region_emission_series(warehouse).collect()]


def test_doc_reports_skip_nulls_and_count_repeats(spark):
    from climaframe import schema as S

    # Made-up documents: a repeated element, a null value, a null region.
    rows = [
        ("A", "Same", ("R1", "North"), [(2020, "Coal", 1.0), (2020, "Coal", 1.0), (2020, "Oil", None)], [], []),
        ("B", "Same", None, [(2020, "Gas", 2.0)], [(2020, "Hydro", None)], []),
        ("C", "Other", ("R2", "North"), [(2020, "Gas", None)], [(2020, "Nuclear", 5.0)], []),
    ]
    docs = spark.createDataFrame(rows, S.DOCUMENT_SCHEMA)
    top = [tuple(r) for r in DOC.doc_top_emitters(docs).collect()]
    assert top == [("Same", 4.0), ("Other", None)]
    regions = [tuple(r) for r in DOC.doc_emissions_by_region(docs).collect()]
    assert regions == [("North", 2.0), (None, 2.0)]
    mix = {r["pais"]: (r["consumo_renovavel"], r["consumo_nao_renovavel"]) for r in DOC.doc_energy_mix(docs).collect()}
    assert mix == {"Same": (0.0, 0.0), "Other": (0.0, 0.0)}
    series = DOC.document_emission_series(docs).where(F.col("pais") == "Same").first()["series"]
    assert [tuple(e) for e in series] == [(2020, 4.0)]


def test_a_bucket_of_nulls_is_zero_and_ranks_so(spark):
    from climaframe import schema as S

    # Made-up documents: only nulls, a negative value and no renewable source at all.
    energy = {"Nulls": [(2020, "Hydro", None)], "Negative": [(2020, "Wind", -1.0)], "Coal": [(2020, "Coal", 3.0)]}
    docs = spark.createDataFrame([(n, n, None, [], e, []) for n, e in energy.items()], S.DOCUMENT_SCHEMA)
    assert [tuple(r) for r in DOC.doc_energy_mix(docs).collect()] == [
        ("Coal", 0.0, 3.0), ("Nulls", 0.0, 0.0), ("Negative", -1.0, 0.0)]
