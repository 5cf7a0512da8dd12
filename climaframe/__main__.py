"""Command line: run the batch jobs over a folder of input tables.

    python -m climaframe refresh   INPUT WAREHOUSE      validate-then-write the 13 tables
    python -m climaframe validate  INPUT                print every constraint and its violations
    python -m climaframe documents INPUT COLLECTION     rebuild the country document collection
    python -m climaframe reports   INPUT OUT            export the five warehouse reports as CSV
    python -m climaframe doc-reports INPUT OUT          export the five document reports as CSV
    python -m climaframe merge     STORE TABLE BATCH... upsert release batches into a panel store

INPUT holds co2_panel.parquet, energy_panel.parquet, region_map.parquet and
country_docs.parquet.  Jobs that stage data write under spark.checkpoint.dir.
Spark settings (master, memory, checkpoint folder) come from spark-submit or
spark-defaults.conf.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from climaframe.session import create_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="climaframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name, args in (("refresh", ("input", "warehouse")), ("validate", ("input",)),
                       ("documents", ("input", "collection")), ("reports", ("input", "out")),
                       ("doc-reports", ("input", "out"))):
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
    merge = sub.add_parser("merge")
    merge.add_argument("store")
    merge.add_argument("table")
    merge.add_argument("batches", nargs="+")
    opts = parser.parse_args(argv)

    spark = create_session(app_name=f"climaframe-{opts.command}")
    from climaframe.plans import releases, validation, warehouse

    if opts.command == "refresh":
        result = warehouse.warehouse_refresh_job(spark, opts.input, opts.warehouse)
    elif opts.command == "validate":
        result = validation.warehouse_validate_job(spark, opts.input)
    elif opts.command == "documents":
        result = warehouse.country_document_refresh_job(spark, opts.input, opts.collection)
    elif opts.command == "reports":
        result = warehouse.sql_report_export_job(spark, opts.input, opts.out)
    elif opts.command == "doc-reports":
        result = warehouse.document_report_export_job(spark, opts.input, opts.out)
    else:
        batches = [spark.read.parquet(path) for path in opts.batches]
        merged = releases.upsert_releases(spark, batches, opts.store, opts.table)
        result = merged.agg(F.count(F.lit(1)).alias("rows"),
                            F.countDistinct("iso_code", "year").alias("country_years"))
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
