"""Upserting panel releases into a stored current panel.

The store is merge-on-read: each applied batch is reduced to its own latest
versions and written as one partition ``batch_id=<id>`` of the store, and the
current panel is the latest-version merge of all partitions.  Because the
latest-version merge is associative, commutative and idempotent, the result
does not depend on how releases were split into batches, on their order, or
on a batch being applied twice. A batch therefore gets a fresh id unless the
caller names it; a named batch that is applied again replaces its own partition
and no other.  ``compact`` folds the store into one merged panel table.

Appending a batch costs the batch, not the panel: no existing data is read or
rewritten until compaction.

``update_panel`` keeps the current panel itself as a table, in buckets of the country
code. A batch rewrites only the buckets that hold its countries, and reading the
panel merges nothing. Use it where the panel is read more often than it is updated.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from climaframe.operators.versions import latest_versions
from climaframe.sources.snapshots import BUCKETS, read_buckets, update_buckets

BATCH_COLUMN = "batch_id"


def merge_releases(*frames: DataFrame) -> DataFrame:
    """Latest versions per (iso_code, year) over all given panels or batches.

    Rows with a null iso_code or year are left out; exact repeats collapse;
    distinct rows tied at the latest ``released_at`` are all kept.  Values are
    unchanged (NaN stays NaN).
    """
    union = reduce(lambda a, b: a.unionByName(b), frames)
    return latest_versions(union, ("iso_code", "year"), "released_at")


def apply_release(batch: DataFrame, store_dir: str, batch_id: str | int | None = None) -> None:
    """Add one release batch to the store.

    Without ``batch_id`` the batch gets a fresh one, which is always safe. Name a batch
    only to replace it later: an id used again drops the rows that it held before, also
    when the new batch is empty. Ids consist of letters, digits, ``-`` and ``_``.
    """
    name = uuid.uuid4().hex if batch_id is None else str(batch_id)
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(f"not a batch id: {name!r}")
    (merge_releases(batch).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{store_dir.rstrip('/')}/{BATCH_COLUMN}={name}"))


def read_current(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current panel: the latest-version merge of every applied batch.

    Columns that only some releases have are null in the rows of the others.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(store_dir).drop(BATCH_COLUMN)
    return merge_releases(stored)


def compact(spark: SparkSession, store_dir: str, table_dir: str) -> DataFrame:
    """Write the merged current panel as one table at ``table_dir`` and return a reader of it."""
    read_current(spark, store_dir).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def upsert_releases(spark: SparkSession, batches: list[DataFrame], store_dir: str,
                    table_dir: str, batch_ids: list[str] | None = None) -> DataFrame:
    """Apply ``batches`` in the given order, then write and return the merged panel table.

    ``batch_ids`` name the batches in the store, see ``apply_release``; by default each
    gets a fresh id, so earlier batches of the store always stay.
    """
    ids = batch_ids if batch_ids is not None else [None] * len(batches)
    if len(ids) != len(batches):
        raise ValueError("one batch id per batch")
    for batch_id, batch in zip(ids, batches):
        apply_release(batch, store_dir, batch_id)
    return compact(spark, store_dir, table_dir)


def update_panel(batch: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of releases into the current panel stored at ``table_dir``.

    Batches may come in any order or again: the table ends up the same. One that stops halfway
    leaves the table as it was.
    """
    update_buckets(merge_releases(batch), table_dir, "iso_code", merge_releases, buckets)


def read_panel(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current panel as ``update_panel`` stored it; None before the first batch."""
    return read_buckets(spark, table_dir)


RELEASE_MERGE_SQL = """
SELECT DISTINCT * FROM co2_panel
WHERE iso_code IS NOT NULL AND year IS NOT NULL
QUALIFY released_at = max(released_at) OVER (PARTITION BY iso_code, year)"""
