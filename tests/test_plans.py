"""Physical plan properties: no Python evaluation, no shuffle in the reshapes,
filters pushed into the Parquet scan, and one aggregate per hot key."""

from __future__ import annotations

import os

import pytest
from conftest import explain_text

from climaframe.plans import documents as DOC
from climaframe.plans import reports as R
from climaframe.plans import tables as TB
from climaframe.sources.panels import ingest_co2_panel, ingest_energy_panel, read_input


def plan_of(df) -> str:
    return explain_text(df)


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_reshapes_have_no_join_or_exchange(spark, data_dir):
    co2 = ingest_co2_panel(read_input(spark, data_dir, "co2_panel"))
    energy = ingest_energy_panel(read_input(spark, data_dir, "energy_panel"))
    for df in (TB.build_pollutant_emissions(co2), TB.build_energy_activity(energy),
               TB.unpivot_pollutant_columns(co2)):
        plan = plan_of(df)
        assert "Exchange" not in plan and "Join" not in plan
        assert "Generate" in plan or "Expand" in plan


def test_no_plan_evaluates_python(spark, data_dir):
    w = R.Warehouse.from_folder(spark, data_dir)
    docs = read_input(spark, data_dir, "country_docs")
    frames = [R.emissions_by_region(w), R.energy_mix(w), R.emission_reduction(w), R.emission_percentiles(w),
              DOC.build_country_documents_job(spark, data_dir), DOC.doc_energy_mix(docs)]
    for df in frames:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_country_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(R.emission_trend_job(spark, data_dir))
    assert "EqualTo(iso_code,KVR)" in plan
    assert "GreaterThanOrEqual(year,2000)" in plan and "LessThanOrEqual(year,2020)" in plan


def test_document_scan_prunes_columns(spark, data_dir):
    plan = plan_of(DOC.doc_top_emitters_job(spark, data_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "energia" not in schema and "pib:" not in schema and "emissoes" in schema
