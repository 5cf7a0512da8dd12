"""Every query with a DuckDB statement, compared on the sf0.01 tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same, duck

from climaframe.plans import audits, documents, profiles, quarantine, releases, reports, tables, validation, warehouse

CASES = {
    "build_regions": (tables.build_regions_job, tables.BUILD_REGIONS_SQL),
    "build_countries": (tables.build_countries_job, tables.BUILD_COUNTRIES_SQL),
    "build_gdp": (tables.build_gdp_job, tables.BUILD_GDP_SQL),
    "build_population": (tables.build_population_job, tables.BUILD_POPULATION_SQL),
    "build_ghg_totals": (tables.build_ghg_totals_job, tables.BUILD_GHG_TOTALS_SQL),
    "build_trade_emissions": (tables.build_trade_emissions_job, tables.BUILD_TRADE_EMISSIONS_SQL),
    "build_pollutant_emissions": (tables.build_pollutant_emissions_job, tables.BUILD_POLLUTANT_EMISSIONS_SQL),
    "build_energy_activity": (tables.build_energy_activity_job, tables.BUILD_ENERGY_ACTIVITY_SQL),
    "unpivot": (tables.unpivot_job, tables.UNPIVOT_SQL),
    "co2_panel_ingest": (tables.co2_panel_ingest_job, tables.CO2_PANEL_INGEST_SQL),
    "energy_panel_ingest": (tables.energy_panel_ingest_job, tables.ENERGY_PANEL_INGEST_SQL),
    "table_head": (tables.table_head_job, tables.TABLE_HEAD_SQL),
    "extract_emissions": (documents.extract_emissions_job, documents.EXTRACT_EMISSIONS_SQL),
    "extract_energy": (documents.extract_energy_job, documents.EXTRACT_ENERGY_SQL),
    "build_country_documents": (documents.build_country_documents_job, documents.BUILD_COUNTRY_DOCUMENTS_SQL),
    "emission_trend": (reports.emission_trend_job, reports.EMISSION_TREND_SQL),
    "emissions_by_country": (reports.emissions_by_country_job, reports.EMISSIONS_BY_COUNTRY_SQL),
    "energy_mix": (reports.energy_mix_job, reports.ENERGY_MIX_SQL),
    "emissions_by_region": (reports.emissions_by_region_job, reports.EMISSIONS_BY_REGION_SQL),
    "emission_reduction": (reports.emission_reduction_job, reports.EMISSION_REDUCTION_SQL),
    "energy_trend": (reports.energy_trend_job, reports.ENERGY_TREND_SQL),
    "energy_mix_by_region": (reports.energy_mix_by_region_job, reports.ENERGY_MIX_BY_REGION_SQL),
    "region_emission_series": (reports.region_emission_series_job, reports.REGION_EMISSION_SERIES_SQL),
    "source_emission_series": (reports.source_emission_series_job, reports.SOURCE_EMISSION_SERIES_SQL),
    "emission_change": (reports.emission_change_job, reports.EMISSION_CHANGE_SQL),
    "emissions_per_capita": (reports.emissions_per_capita_job, reports.EMISSIONS_PER_CAPITA_SQL),
    "source_share": (reports.source_share_job, reports.SOURCE_SHARE_SQL),
    "emission_growth": (reports.emission_growth_job, reports.EMISSION_GROWTH_SQL),
    "renewable_share": (reports.renewable_share_job, reports.RENEWABLE_SHARE_SQL),
    "region_volatility": (reports.region_volatility_job, reports.REGION_VOLATILITY_SQL),
    "top_emitters_gdp": (reports.top_emitters_gdp_job, reports.TOP_EMITTERS_GDP_SQL),
    "emission_intensity_series": (reports.emission_intensity_series_job,
                                  reports.EMISSION_INTENSITY_SERIES_SQL),
    "doc_emission_trend": (documents.doc_emission_trend_job, documents.DOC_EMISSION_TREND_SQL),
    "doc_top_emitters": (documents.doc_top_emitters_job, documents.DOC_TOP_EMITTERS_SQL),
    "doc_energy_mix": (documents.doc_energy_mix_job, documents.DOC_ENERGY_MIX_SQL),
    "doc_emissions_by_region": (documents.doc_emissions_by_region_job, documents.DOC_EMISSIONS_BY_REGION_SQL),
    "doc_emission_reduction": (documents.doc_emission_reduction_job, documents.DOC_EMISSION_REDUCTION_SQL),
    "document_emission_series": (documents.document_emission_series_job,
                                 documents.DOCUMENT_EMISSION_SERIES_SQL),
    "document_region_series": (documents.document_region_series_job,
                               documents.DOCUMENT_REGION_SERIES_SQL),
    "document_lookup": (documents.document_lookup_job, documents.DOCUMENT_LOOKUP_SQL),
    "document_profile": (documents.document_profile_job, documents.DOCUMENT_PROFILE_SQL),
    "count_rows": (documents.count_rows_job, documents.COUNT_ROWS_SQL),
    "document_unnest": (documents.document_unnest_job, documents.DOCUMENT_UNNEST_SQL),
    "check_primary_key": (validation.check_primary_key_job, validation.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (validation.check_foreign_key_job, validation.CHECK_FOREIGN_KEY_SQL),
    "warehouse_validate": (validation.warehouse_validate_job, validation.WAREHOUSE_VALIDATE_SQL),
    "check_not_null": (validation.check_not_null_job, validation.CHECK_NOT_NULL_SQL),
    "check_domain": (validation.check_domain_job, validation.CHECK_DOMAIN_SQL),
    "warehouse_refresh": (warehouse.warehouse_refresh_job, validation.WAREHOUSE_REFRESH_SQL),
    "countries_without_region": (audits.countries_without_region_job, audits.COUNTRIES_WITHOUT_REGION_SQL),
    "panel_repeated_rows": (audits.panel_repeated_rows_job, audits.PANEL_REPEATED_ROWS_SQL),
    "revision_history": (audits.revision_history_job, audits.REVISION_HISTORY_SQL),
    "country_name_conflicts": (audits.country_name_conflicts_job, audits.COUNTRY_NAME_CONFLICTS_SQL),
    "region_suggestions": (audits.region_suggestions_job, audits.REGION_SUGGESTIONS_SQL),
    "warehouse_quarantine_load": (quarantine.warehouse_quarantine_load_job, quarantine.QUARANTINE_LOAD_SQL),
    "country_year_profile": (profiles.country_year_profile_job, profiles.COUNTRY_YEAR_PROFILE_SQL),
    "emission_drivers": (profiles.emission_drivers_job, profiles.EMISSION_DRIVERS_SQL),
    "series_gaps": (profiles.series_gaps_job, profiles.SERIES_GAPS_SQL),
    "release_vintages": (profiles.release_vintages_job, profiles.RELEASE_VINTAGES_SQL),
    "running_total_breaks": (audits.running_total_breaks_job, audits.RUNNING_TOTAL_BREAKS_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"emission_trend", "emissions_by_country", "energy_mix", "emissions_by_region",
           "emission_reduction", "energy_trend", "energy_mix_by_region", "region_emission_series",
           "source_emission_series", "emission_change", "emissions_per_capita", "doc_emission_trend",
           "doc_top_emitters", "doc_energy_mix", "doc_emission_reduction", "table_head",
           "source_share", "emission_growth", "renewable_share", "region_volatility", "top_emitters_gdp",
           "emission_intensity_series", "document_region_series"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    expected = duck(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected, ordered=name in ORDERED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_merge_statement(spark, data_root, folder, scratch):
    data_dir = os.path.join(data_root, folder)
    from climaframe.sources.panels import read_input

    panel = read_input(spark, data_dir, "co2_panel")
    merged = releases.merge_releases(panel)
    assert_same(merged, duck(data_dir).execute(releases.RELEASE_MERGE_SQL).df())
