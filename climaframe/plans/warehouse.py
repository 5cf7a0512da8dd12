"""Warehouse refresh, document refresh and report exports.

``refresh_warehouse`` is validate-then-write.  The 13 tables are first staged
under the shared checkpoint folder (which also cuts their lineage: validation
and publishing read the staged files, and a lost executor never forces a
rebuild from the raw panels), and every constraint is checked on the staged
copies.  Only when no check fails are the tables written, as a new version
that readers switch to once all 13 are complete.  A failed check or a stop at
any point leaves the earlier version readable; a rerun rebuilds the same tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.functions import literal_table
from climaframe.plans import documents as DOC
from climaframe.plans import reports as R
from climaframe.plans.validation import build_warehouse_tables, constraint_report
from climaframe.session import checkpoint_root, scratch_path
from climaframe.sources.files import (
    read_csv_by_name,
    read_documents,
    read_warehouse,
    stage_tables,
    table_path,
    write_csv,
    write_documents,
    write_tables,
)
from climaframe.sources.panels import current_co2, current_energy, read_input
from climaframe.sources.snapshots import publish_snapshot

log = logging.getLogger(__name__)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


CONSTANT_TABLES = ("tipo_gases", "gases", "fontes_poluente", "fontes_energia", "mudanca_temperatura")

REFRESH_SCHEMA = "table_name string, rows bigint, violations bigint, written boolean"
EXPORT_SCHEMA = "report string, rows bigint, ok boolean"


def materialize_warehouse(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame,
                          staging_dir: str, names: Collection[str] | None = None) -> dict[str, DataFrame]:
    """Build all 13 tables and stage those in ``names`` (default: all that are derived).

    The current panels are staged first, so the latest-version selection runs
    once per panel rather than once per table built from it.
    """
    panels = stage_tables({"co2_current": current_co2(raw_co2),
                           "energy_current": current_energy(raw_energy)}, staging_dir)
    built = build_warehouse_tables(raw_co2, raw_energy, region_map,
                                   panels["co2_current"], panels["energy_current"])
    # The fixed lookups and the empty table are literals; only derived tables are staged.
    derived = {n: df for n, df in built.items() if n not in CONSTANT_TABLES and (names is None or n in names)}
    staged = stage_tables(derived, staging_dir) if derived else {}
    return {n: staged.get(n, built[n]) for n in built}


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["table_name"]: r["rows"] for r in union.collect()}


def publish_warehouse(tables: dict[str, DataFrame], warehouse_dir: str) -> None:
    """Write all 13 tables as a new version, then switch readers to it."""
    version = f"versions/{uuid.uuid4().hex}"
    write_tables(tables, f"{warehouse_dir.rstrip('/')}/{version}")
    publish_snapshot(tables["paises"].sparkSession, warehouse_dir, {name: table_path(version, name) for name in tables})


def refresh_warehouse(raw_co2: DataFrame, raw_energy: DataFrame, region_map: DataFrame,
                      warehouse_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Rebuild all 13 tables, check every constraint, and write them only if all pass.

    Returns one row per table: table_name, rows (as built), violations (sum over
    the table's constraints) and written (true for every table when the total
    of violations is 0, else false for every table).
    """
    spark = raw_co2.sparkSession
    staged = materialize_warehouse(raw_co2, raw_energy, region_map,
                                   staging_dir or scratch_path(spark, "warehouse-staging"))

    # The report holds one row per declared constraint, a number fixed by the schema.
    report = constraint_report(staged).groupBy("table_name").agg(F.sum("violations").alias("v"))
    violations = {r["table_name"]: int(r["v"]) for r in report.collect()}
    rows = _row_counts(staged)
    clean = sum(violations.values()) == 0
    if clean:
        publish_warehouse({name: staged[name] for name in S.LOAD_ORDER}, warehouse_dir)
    summary = [(name, rows[name], violations.get(name, 0), clean) for name in S.LOAD_ORDER]
    return literal_table(spark, _schema(REFRESH_SCHEMA), summary)


def default_location(spark: SparkSession, name: str) -> str:
    """A stable location under the shared checkpoint folder for jobs run without one."""
    return f"{checkpoint_root(spark)}/climaframe/{name}"


# ---------------------------------------------------------------------------
# Report exports
# ---------------------------------------------------------------------------

ReportFn = Callable[[], DataFrame]

# Derived tables that the warehouse reports read.
REPORT_TABLES = ("paises", "regiao", "emissao_poluentes", "atividades_energia")


def export_reports(spark: SparkSession, reports: dict[str, ReportFn], out_dir: str) -> DataFrame:
    """Run each report and save it as one header CSV at ``<out_dir>/<report>``.

    A failing report is recorded (rows null, ok false) and the rest still run.
    Row counts are read back from the written files, which also proves the
    file holds the report.
    """
    results = []
    for name, make in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            df = make()
            write_csv(df, path, single_file=True)
            n = read_csv_by_name(spark, path, df.schema, multi_line=True).count()
            results.append((name, n, True))
        except Exception:
            log.exception("report %s failed; continuing with the rest", name)
            results.append((name, None, False))
    return literal_table(spark, _schema(EXPORT_SCHEMA), results)


def _session_over(spark: SparkSession, warehouse_dir: str) -> SparkSession:
    """A session of its own in which every stored warehouse table is a view under its name."""
    session = spark.newSession()
    for name, table in read_warehouse(session, warehouse_dir).items():
        table.createOrReplaceTempView(name)
    return session


def run_saved_reports(spark: SparkSession, warehouse_dir: str, files: dict[str, str], out_dir: str,
                      parameters: dict[str, object] | None = None) -> DataFrame:
    """Run the SQL text saved in each of ``files`` (report name -> path) on the stored warehouse.

    A text names the tables as stored and may use named parameters (``:ano``). Results are
    saved like those of ``export_reports``, which also gives the returned summary: a broken
    report is recorded and the rest still run.
    """
    session = _session_over(spark, warehouse_dir)

    def report(path: str) -> ReportFn:
        return lambda: session.sql(spark.read.text(path, wholetext=True).first()[0], args=parameters or {})

    return export_reports(spark, {name: report(path) for name, path in files.items()}, out_dir)


def extract_table(spark: SparkSession, warehouse_dir: str, source: str, out_dir: str) -> DataFrame:
    """Save a stored table, or the result of a query over the stored tables, as CSV and return it.

    ``source`` is a table name or SQL text. An earlier extract at ``out_dir`` is replaced;
    the returned rows are read back from the files.
    """
    session = _session_over(spark, warehouse_dir)
    result = session.table(source) if source in S.TABLES else session.sql(source)
    write_csv(result, out_dir)
    return read_csv_by_name(spark, out_dir, result.schema, multi_line=True)


def warehouse_reports(w: R.Warehouse) -> dict[str, ReportFn]:
    """The five warehouse reports with their default parameters."""
    return {
        "emission_trend": lambda: R.emission_trend(w),
        "emissions_by_country": lambda: R.emissions_by_country(w),
        "energy_mix": lambda: R.energy_mix(w),
        "emissions_by_region": lambda: R.emissions_by_region(w),
        "emission_reduction": lambda: R.emission_reduction(w),
    }


def document_reports(docs: DataFrame) -> dict[str, ReportFn]:
    """The five document reports with their default parameters."""
    return {
        "doc_emission_trend": lambda: DOC.doc_emission_trend(docs),
        "doc_top_emitters": lambda: DOC.doc_top_emitters(docs),
        "doc_energy_mix": lambda: DOC.doc_energy_mix(docs),
        "doc_emissions_by_region": lambda: DOC.doc_emissions_by_region(docs),
        "doc_emission_reduction": lambda: DOC.doc_emission_reduction(docs),
    }


# ---------------------------------------------------------------------------
# Document refresh
# ---------------------------------------------------------------------------


def refresh_documents(tables: dict[str, DataFrame], collection_dir: str) -> DataFrame:
    """Fold warehouse tables into documents, replace the stored collection,
    count it and profile every stored document."""
    spark = tables["paises"].sparkSession
    lookups = {k: tables[k] for k in ("fontes_poluente", "fontes_energia")}
    docs = DOC.build_country_documents(
        tables["paises"], tables["regiao"],
        DOC.extract_emissions(tables["emissao_poluentes"], lookups),
        DOC.extract_energy(tables["atividades_energia"], lookups),
        tables["indicadores_economicos"])
    write_documents(docs, collection_dir)
    stored = read_documents(spark, collection_dir)
    n = DOC.count_documents(stored).first()["n_documents"]
    log.info("stored %d country documents at %s", n, collection_dir)
    return DOC.document_profile(stored)


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def inputs(spark: SparkSession, data_dir: str):
    return (read_input(spark, data_dir, "co2_panel"), read_input(spark, data_dir, "energy_panel"),
            read_input(spark, data_dir, "region_map"))


def warehouse_refresh_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return refresh_warehouse(*inputs(spark, data_dir),
                             warehouse_dir or default_location(spark, "warehouse"))


COUNTRY_TRADE_SQL = """
SELECT e.iso_code, p.nome AS pais, e.ano, e.comercio_co2, e.consumo_co2
FROM emissao_comercio e JOIN paises p ON p.iso_code = e.iso_code"""


def store_built_tables(spark: SparkSession, data_dir: str) -> str:
    """Store all 13 tables as built, unchecked, in a fresh folder and return it."""
    folder = scratch_path(spark, "built-tables")
    tables = materialize_warehouse(*inputs(spark, data_dir), folder)
    write_tables({name: tables[name] for name in CONSTANT_TABLES}, folder, partitioned=False)
    return folder


def table_extract_job(spark: SparkSession, data_dir: str, source: str = COUNTRY_TRADE_SQL) -> DataFrame:
    """By default, trade emissions with the names of their countries."""
    return extract_table(spark, store_built_tables(spark, data_dir), source, default_location(spark, "extracts/table"))


def sql_report_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    staged = materialize_warehouse(*inputs(spark, data_dir), scratch_path(spark, "report-tables"), REPORT_TABLES)
    return export_reports(spark, warehouse_reports(R.Warehouse.from_tables(staged)),
                          out_dir or default_location(spark, "reports/warehouse"))


def document_report_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    docs = read_input(spark, data_dir, "country_docs")
    return export_reports(spark, document_reports(docs),
                          out_dir or default_location(spark, "reports/documents"))


def country_document_refresh_job(spark: SparkSession, data_dir: str,
                                 collection_dir: str | None = None) -> DataFrame:
    tables = materialize_warehouse(*inputs(spark, data_dir), scratch_path(spark, "document-tables"),
                                   (*REPORT_TABLES, "indicadores_economicos"))
    return refresh_documents(tables, collection_dir or default_location(spark, "country_documents"))
