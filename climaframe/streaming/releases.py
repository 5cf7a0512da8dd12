"""Structured Streaming ingest of panel releases.

Rows arrive in any order; an older version arriving after a newer one must
not replace it.  Each micro-batch is merged into the stored current panel
(``plans.releases.update_panel``), so:

* the streaming checkpoint records which files each batch read, and the merge drops
  what a batch replayed after a restart repeats: no row is lost or counted twice, also
  when a stream with a new checkpoint goes on with the same table;
* a late, older row never wins the latest-version merge;
* a micro-batch rewrites only the buckets that hold its countries, and readers merge nothing.

Streams that feed one table must run one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe.functions import literal_table, nan_as_null
from climaframe.plans.releases import read_panel, update_panel
from climaframe.session import scratch_path
from climaframe.sources.panels import read_input


def stream_panel(spark: SparkSession, directory: str, schema: T.StructType,
                 file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming reader of the Parquet files in ``directory`` matching ``file_glob``.

    ``directory`` may itself be a glob (``landing/*``) when each release lands
    as a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def ingest_release_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True, processing_time: str | None = None):
    """Start the upsert of a release stream into the current panel at ``table_dir``.

    With ``available_now`` the query processes everything available and stops;
    otherwise it runs on a ``processing_time`` trigger.  Returns the query.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        update_panel(batch, table_dir)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def release_totals(current: DataFrame) -> DataFrame:
    """Per year: entities (distinct codes) and the sum of co2_including_luc
    (NaN and null skipped; null when no value) over the current panel."""
    return (current.groupBy("year")
            .agg(F.countDistinct("iso_code").alias("entities"),
                 F.sum(nan_as_null("co2_including_luc")).alias("total_co2_including_luc")))


def run_release_stream(spark: SparkSession, directory: str, schema: T.StructType, file_glob: str,
                       table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the available release files into the table and return the current panel."""
    query = ingest_release_stream(
        stream_panel(spark, directory, schema, file_glob, max_files_per_trigger), table_dir, checkpoint_dir)
    query.awaitTermination()
    panel = read_panel(spark, table_dir)
    return literal_table(spark, schema, []) if panel is None else panel


# ---------------------------------------------------------------------------
# Jobs over an input folder
# ---------------------------------------------------------------------------


def release_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the emissions panel into a fresh table and return the upserted current panel.

    The panel may be one Parquet file or a folder of part files.
    """
    run, name = scratch_path(spark, "release-stream"), "co2_panel.parquet"
    panel = read_input(spark, data_dir, "co2_panel")
    single = any(file.endswith(f"/{name}") for file in panel.inputFiles())
    folder, files = (data_dir, name) if single else (f"{data_dir.rstrip('/')}/{name}", "*")
    return run_release_stream(spark, folder, panel.schema, files, f"{run}/panel", f"{run}/checkpoint")


def stream_release_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year totals of the latest fossil and land-use emissions over the stream."""
    return release_totals(release_stream_ingest_job(spark, data_dir))


STREAM_RELEASE_TOTALS_SQL = """
WITH cur AS (
  SELECT DISTINCT * FROM co2_panel
  WHERE iso_code IS NOT NULL AND year IS NOT NULL
  QUALIFY released_at = max(released_at) OVER (PARTITION BY iso_code, year))
SELECT year, count(DISTINCT iso_code) AS entities,
       sum(CASE WHEN isnan(co2_including_luc) THEN NULL ELSE co2_including_luc END)
         AS total_co2_including_luc
FROM cur GROUP BY year"""
