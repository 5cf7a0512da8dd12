"""Keeping the stored country documents up to date with new panel releases.

The store at one root holds the releases of both panels, every name that a country was published
under, and the documents, each as a table in buckets. A release is put beside the earlier ones and
touches the countries it has rows of. Only their documents are built again, from the rows of their
buckets, and only the buckets that hold them are rewritten. Every step gives the same result when it is
repeated, so after a stop the batch is applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.functions import cut
from climaframe.plans.documents import documents_from_current, stage_document_facts
from climaframe.plans.releases import merge_releases
from climaframe.plans.tables import choose_countries, country_candidates
from climaframe.session import scratch_path
from climaframe.sources.files import stage_tables
from climaframe.sources.panels import used_columns
from climaframe.sources.snapshots import add_to_buckets, read_buckets, replace_in_buckets, touched_buckets, update_buckets


def replace_documents(docs: DataFrame, root: str) -> None:
    """Put ``docs``, one for each _id, in the place of stored documents with their _id; others stay as stored."""
    replace_in_buckets(docs, f"{root.rstrip('/')}/documents", "_id")


def read_stored_documents(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored collection; None before the first document."""
    return read_buckets(spark, f"{root.rstrip('/')}/documents")


def _add_releases(panel: DataFrame, schema: T.StructType, table_dir: str) -> None:
    rows = used_columns(panel, schema).where(F.col("iso_code").isNotNull() & F.col("year").isNotNull())
    add_to_buckets(rows, table_dir, "iso_code", merge_releases)


def _rows_of(spark: SparkSession, table_dir: str, countries: DataFrame) -> DataFrame:
    """The stored rows of these countries, read from their buckets alone."""
    rows = read_buckets(spark, table_dir, touched_buckets(spark, table_dir, countries))
    return rows.join(countries, "iso_code", "left_semi")


def merge_country_releases(co2: DataFrame, energy: DataFrame, region_map: DataFrame, root: str) -> None:
    """Apply one batch of releases of both panels to the documents stored at ``root``.

    Afterwards each country that any batch had has the document that a full build over all
    batches gives. Batches may come in any order, split in any way, or again. Either panel may be empty.
    ``region_map`` must be the one of the earlier batches: a changed one needs a full build.
    """
    spark, root = co2.sparkSession, root.rstrip("/")
    names = country_candidates(co2, energy).withColumn("code", cut("iso_code", 4))
    staged = stage_tables({"names": names, "touched": names.select("code").distinct()}, scratch_path(spark, "release"))
    _add_releases(co2, S.CO2_INGEST_SCHEMA, f"{root}/co2")
    _add_releases(energy, S.ENERGY_INGEST_SCHEMA, f"{root}/energy")
    update_buckets(staged["names"], f"{root}/names", "code", lambda stored, new: stored.unionByName(new).distinct())

    # Documents carry codes of at most four characters, and facts match them uncut.
    countries = staged["touched"].withColumnRenamed("code", "iso_code")
    known = read_buckets(spark, f"{root}/names", touched_buckets(spark, f"{root}/names", countries))
    if known is None:
        return
    candidates = known.join(staged["touched"], "code", "left_semi").drop("code")
    current = stage_document_facts(_rows_of(spark, f"{root}/co2", countries), _rows_of(spark, f"{root}/energy", countries),
                                   scratch_path(spark, "touched-countries"))
    replace_documents(documents_from_current(choose_countries(candidates, region_map), region_map, *current), root)


def stored_panel(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current rows of the panel ``co2`` or ``energy`` that the documents were built from, with the
    columns that the jobs use; None before the first batch."""
    rows = read_buckets(spark, f"{root.rstrip('/')}/{name}")
    return None if rows is None else merge_releases(rows).drop("_others")
