"""Table builders and warehouse reports on hand-made panels with known answers."""

from __future__ import annotations

import pytest
from conftest import RELEASE_2, collect_set, make_co2, make_energy, make_region_map
from pyspark.sql import functions as F

from climaframe.plans import reports as R
from climaframe.plans import tables as TB
from climaframe.sources.panels import MissingColumnsError, current_co2, current_energy


@pytest.fixture
def cur(small_inputs):
    co2, energy, _ = small_inputs
    return current_co2(co2), current_energy(energy)


@pytest.fixture
def warehouse(small_inputs):
    return R.Warehouse.from_inputs(*small_inputs)


def test_regions_cut_codes_and_add_world(small_inputs):
    _, _, region_map = small_inputs
    assert collect_set(TB.build_regions(region_map)) == {
        ("RG1", "Region One"), ("REGI", "Region Two"), ("WLD", "World")}


def test_regions_keep_existing_world_and_smallest_name(spark):
    region_map = make_region_map(spark, [
        ("A", "A", "WLD", "Whole world"), ("B", "B", "EAS", "Eastern coasts "),
        ("C", "C", "EAS", "Eastern Coasts"), ("D", "D", None, "Nowhere"), ("E", "E", "NUL", None)])
    assert collect_set(TB.build_regions(region_map)) == {
        ("WLD", "Whole world"), ("EAS", "Eastern Coasts")}


def test_countries_priority_region_fallback_and_cut(small_inputs):
    assert collect_set(TB.build_countries(*small_inputs)) == {
        ("AAA", "RG1", "Aland"), ("BBB", "RG1", "Bland"), ("CCC", "WLD", "Cland"), ("DDD", "WLD", "Dland")}


def test_countries_two_listed_regions_take_smallest_code(spark):
    co2 = make_co2(spark, [dict(country="Long name " + "x" * 60, iso_code="ABCDE", year=2000)])
    energy = make_energy(spark, [dict(country="Another", iso_code="ABCDE", year=2000)])
    region_map = make_region_map(spark, [("ABCDE", "n", "ZZ", "Zed"), ("ABCDE", "n", "AA", "Ay")])
    (row,) = TB.build_countries(co2, energy, region_map).collect()
    assert row["iso_code"] == "ABCD" and row["regiao_code"] == "AA"
    assert row["nome"] == ("Long name " + "x" * 60)[:50]


def test_gdp_collapses_equal_rows(cur):
    assert collect_set(TB.build_gdp(*cur)) == {("AAA", 2010, 1000.0), ("AAA", 2020, 2000.0), ("CCC", 2020, 300.0)}


def test_gdp_keeps_disagreeing_values(spark):
    co2 = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, gdp=1.0)])
    energy = make_energy(spark, [dict(country="A", iso_code="AAA", year=2020, gdp=2.0)])
    assert collect_set(TB.build_gdp(current_co2(co2), current_energy(energy))) == {
        ("AAA", 2020, 1.0), ("AAA", 2020, 2.0)}


def test_population_rounds_half_to_even(cur):
    assert collect_set(TB.build_population(*cur)) == {
        ("AAA", 2010, 100), ("AAA", 2020, 102), ("BBB", 2010, 50), ("CCC", 2020, 10), ("DDD", 2020, 5)}


def test_totals_and_trade_need_one_value(cur, spark):
    assert TB.build_ghg_totals(cur[0]).count() == 0
    assert TB.build_trade_emissions(cur[0]).count() == 0
    co2 = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, total_ghg=3.0, trade_co2=-1.0)])
    assert collect_set(TB.build_ghg_totals(current_co2(co2))) == {("AAA", 2020, 3.0, None)}
    assert collect_set(TB.build_trade_emissions(current_co2(co2))) == {("AAA", 1, 2020, -1.0, None)}


def test_pollutant_rows_need_both_values(cur):
    rows = collect_set(TB.build_pollutant_emissions(cur[0]))
    assert len(rows) == 7
    assert ("AAA", 1, 3, 2020, 4.0, None) not in rows
    assert ("BBB", 1, 3, 2020, -0.5, -0.5) in rows


def test_land_use_source_reads_total_including_land_use(spark):
    co2 = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, co2_including_luc=7.0,
                                cumulative_co2_including_luc=70.0, land_use_change_co2=1.0)])
    assert collect_set(TB.build_pollutant_emissions(current_co2(co2))) == {("AAA", 1, 7, 2020, 7.0, 70.0)}


def test_energy_rows_need_consumption(cur):
    rows = collect_set(TB.build_energy_activity(cur[1]))
    assert rows == {("AAA", 4, 2020, None, 3.0, 8.0), ("AAA", 2, 2020, 7.0, None, 2.0),
                    ("AAA", 5, 2020, None, None, 100.0), ("BBB", 2, 2020, None, None, 4.0),
                    ("DDD", 5, 2020, None, None, 6.0)}


def test_energy_missing_consumption_column_removes_source(spark):
    energy = make_energy(spark, [dict(country="A", iso_code="AAA", year=2020, hydro_consumption=1.0,
                                      hydro_electricity=2.0, coal_consumption=3.0, coal_production=4.0)],
                         drop=("hydro_consumption", "coal_production"))
    with pytest.warns(UserWarning):
        rows = collect_set(TB.build_energy_activity(current_energy(energy)))
    assert rows == {("AAA", 2, 2020, None, None, 3.0)}


def test_energy_without_any_consumption_column_fails(spark):
    from climaframe import schema as S

    cons = [S.energy_consumption_column(p) for _, _, p, _ in S.ENERGY_SOURCES]
    energy = make_energy(spark, [dict(country="A", iso_code="AAA", year=2020)], drop=tuple(cons))
    with pytest.raises(MissingColumnsError):
        current_energy(energy)


def test_co2_missing_used_column_fails(spark):
    co2 = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020)]).drop("flaring_co2")
    with pytest.raises(MissingColumnsError):
        current_co2(co2)


def test_emission_trend(warehouse):
    got = [tuple(r) for r in R.emission_trend(warehouse, "AAA").collect()]
    assert got == [(2010, "Coal", 10.0), (2010, "Oil", 5.0), (2020, "Coal", 6.0)]


def test_emissions_by_country(warehouse):
    got = [tuple(r) for r in R.emissions_by_country(warehouse).collect()]
    assert got == [("Aland", 6.0), ("Bland", 2.5), ("Cland", 2.0)]


def test_energy_mix_counts_neither_bucket_as_zero(warehouse):
    got = [tuple(r) for r in R.energy_mix(warehouse).collect()]
    assert got == [("Aland", 8.0, 2.0), ("Bland", 0.0, 4.0), ("Dland", 0.0, 0.0)]


def test_emissions_by_region_world_bucket(warehouse):
    got = [tuple(r) for r in R.emissions_by_region(warehouse).collect()]
    assert got == [("Region One", 8.5), ("World", 2.0)]


def test_emission_reduction_only_strict_falls_with_both_years(warehouse):
    df = R.emission_reduction(warehouse)
    assert df.columns == ["pais", "emissao_2010", "emissao_2020", "reducao_emissao"]
    assert [tuple(r) for r in df.collect()] == [("Aland", 15.0, 6.0, -9.0)]


def test_emission_change_keeps_rises(warehouse):
    got = [tuple(r) for r in R.emission_change(warehouse).collect()]
    assert got == [("AAA", "Aland", 15.0, 6.0, -9.0), ("BBB", "Bland", 1.0, 2.5, 1.5)]


def test_emissions_per_capita(warehouse):
    got = [tuple(r) for r in R.emissions_per_capita(warehouse).collect()]
    assert got == [("CCC", "Cland", 2.0, 10, 200000.0), ("AAA", "Aland", 6.0, 102, 6.0e6 / 102)]


def test_emission_intensity_series_needs_both_measures(warehouse):
    got = [tuple(r) for r in R.emission_intensity_series(warehouse).collect()]
    assert got == [("AAA", "Aland", 2010, 15.0, 1000.0, 15000.0),
                   ("AAA", "Aland", 2020, 6.0, 2000.0, 3000.0),
                   ("CCC", "Cland", 2020, 2.0, 300.0, 2.0e6 / 300)]


def test_emission_intensity_series_zero_and_disagreeing_gdp(spark):
    # Made-up panels: a zero GDP, and two panels giving different GDPs for one year.
    co2 = make_co2(spark, [
        dict(country="E", iso_code="EEE", year=2020, gdp=0.0, coal_co2=1.0, cumulative_coal_co2=1.0),
        dict(country="F", iso_code="FFF", year=2020, gdp=100.0, coal_co2=2.0, cumulative_coal_co2=2.0),
    ])
    energy = make_energy(spark, [dict(country="F", iso_code="FFF", year=2020, gdp=300.0)])
    regions = make_region_map(spark, [("EEE", "E", "R1", "Region One")])
    w = R.Warehouse.from_inputs(co2, energy, regions)
    got = [tuple(r) for r in R.emission_intensity_series(w).collect()]
    assert got == [("EEE", "E", 2020, 1.0, 0.0, None), ("FFF", "F", 2020, 2.0, 200.0, 10000.0)]


def test_revision_replaces_values_and_ties_are_kept(spark):
    # Made-up releases of one country-year: a revision, an exact repeat and a tie.
    co2 = make_co2(spark, [
        dict(country="A", iso_code="AAA", year=2020, coal_co2=1.0, cumulative_coal_co2=1.0),
        dict(country="A", iso_code="AAA", year=2020, coal_co2=2.0, cumulative_coal_co2=2.0,
             released_at=RELEASE_2),
        dict(country="A", iso_code="AAA", year=2020, coal_co2=2.0, cumulative_coal_co2=2.0,
             released_at=RELEASE_2),
        dict(country="A", iso_code="AAA", year=2020, coal_co2=3.0, cumulative_coal_co2=3.0,
             released_at=RELEASE_2),
        dict(country="A", iso_code="AAA", year=None, coal_co2=9.0, cumulative_coal_co2=9.0,
             released_at=RELEASE_2),
    ])
    rows = collect_set(TB.build_pollutant_emissions(current_co2(co2)))
    assert rows == {("AAA", 1, 2, 2020, 2.0, 2.0), ("AAA", 1, 2, 2020, 3.0, 3.0)}


def test_nan_counts_as_null(spark):
    co2 = make_co2(spark, [
        dict(country="A", iso_code="AAA", year=2020, coal_co2=float("nan"), cumulative_coal_co2=1.0,
             gdp=float("nan"), gas_co2=1.0, cumulative_gas_co2=1.0)])
    cur = current_co2(co2)
    assert collect_set(TB.build_pollutant_emissions(cur)) == {("AAA", 1, 4, 2020, 1.0, 1.0)}
    assert cur.where(F.col("gdp").isNull()).count() == 1


def test_reports_do_not_change_under_repartition(warehouse):
    shuffled = R.Warehouse(
        countries=warehouse.countries.repartition(5), regions=warehouse.regions.repartition(3),
        pollutant=warehouse.pollutant.repartition(7, "ano"), activity=warehouse.activity.repartition(4),
        population=warehouse.population, lookups=warehouse.lookups)
    for report in (R.emissions_by_country, R.emissions_by_region, R.energy_mix):
        assert report(warehouse).collect() == report(shuffled).collect()
