"""Queries whose result is checked by a brute-force computation rather than a
statement: approximate percentiles, sparse JSON records, exports and the
document refresh round trip."""

from __future__ import annotations

import json
import math
import os

import pytest
from conftest import duck

from climaframe.plans import documents as DOC
from climaframe.plans import reports as R
from climaframe.plans import tables as TB
from climaframe.plans import warehouse as W
from climaframe.sources.files import read_csv_by_name, read_documents


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_percentiles_within_rank_error(spark, data_dir):
    got = {r["ano"]: r for r in R.emission_percentiles_job(spark, data_dir).collect()}
    sums = duck(data_dir).execute(f"""WITH {TB.WAREHOUSE_CTES}
        SELECT p.ano, sum(p.emissao) AS total FROM pollutant p
        WHERE p.iso_code IN (SELECT iso_code FROM countries) GROUP BY p.iso_code, p.ano""").df()
    by_year = {y: sorted(g["total"].tolist()) for y, g in sums.groupby("ano")}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        n = len(values)
        row = got[year]
        assert row["n_countries"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = row[col]
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-12)]
            assert ranks, f"{year} {col} is not one of the values"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sparse_records_hold_only_present_measures(spark, data_dir):
    rows = TB.sparse_record_job(spark, data_dir).collect()
    facts = {(r["iso_code"], r["fonte_energia_id"], r["ano"]): r
             for r in TB.build_energy_activity_job(spark, data_dir).collect()}
    assert len(rows) == len(facts)
    for r in rows:
        fact = facts[(r["iso_code"], r["fonte_energia_id"], r["ano"])]
        expected = {k: fact[k] for k in ("producao", "geracao", "consumo") if fact[k] is not None}
        assert json.loads(r["record"]) == expected


def test_warehouse_report_export(spark, data_dir, scratch):
    result = {r["report"]: r for r in W.sql_report_export_job(spark, data_dir, scratch).collect()}
    w = R.Warehouse.from_folder(spark, data_dir)
    for name, make in W.warehouse_reports(w).items():
        expected = make()
        assert result[name]["ok"] and result[name]["rows"] == expected.count()
        back = read_csv_by_name(spark, f"{scratch}/{name}", expected.schema)
        assert back.collect() == expected.collect()


def test_document_report_export(spark, data_dir, scratch):
    result = {r["report"]: r for r in W.document_report_export_job(spark, data_dir, scratch).collect()}
    assert set(result) == {"doc_emission_trend", "doc_top_emitters", "doc_energy_mix",
                           "doc_emissions_by_region", "doc_emission_reduction"}
    assert all(r["ok"] for r in result.values())
    assert result["doc_top_emitters"]["rows"] == 5


def test_country_document_refresh_round_trip(spark, data_dir, scratch):
    target = f"{scratch}/documents"
    profile = sorted(W.country_document_refresh_job(spark, data_dir, target).collect())
    built = DOC.build_country_documents_job(spark, data_dir)
    assert profile == sorted(DOC.document_profile(built).collect())
    assert len(profile) == TB.build_countries_job(spark, data_dir).count()
    assert sorted(read_documents(spark, target).collect()) == sorted(built.collect())
    # The result reads the stored collection, so a rerun replaces what it reads.
    again = W.country_document_refresh_job(spark, data_dir, target)
    assert sorted(again.collect()) == profile
