"""File sources and sinks: header CSV, typed CSV bulk loads, nested document
collections and warehouse tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaframe import schema as S
from climaframe.sources.snapshots import read_snapshot

# CSV dialect used for both writing and reading, so text round-trips exactly:
# quotes are doubled (RFC 4180), white space is never trimmed, a null is an
# empty field and timestamps keep their microseconds.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Reading only: with a null marker that never occurs, a quoted empty string stays text while
# an empty field is null. A row with too few or too many fields fails the read, whichever
# columns are used: it is how a line break within a field shows when none is expected.
CSV_READ_OPTIONS: dict[str, str] = CSV_OPTIONS | {"nullValue": "\u0000", "inferSchema": "false", "mode": "FAILFAST",
                                                  "columnPruning": "false"}

# Files that may have line breaks in fields are read by one task each, so their size is bounded.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing ``path``.

    ``single_file`` writes one part file in the frame's order; use it only for
    small, already aggregated results (a report), since one task writes it.
    """
    out = df.coalesce(1) if single_file else df
    bound = {} if single_file else {"maxRecordsPerFile": str(CSV_ROWS_PER_FILE)}
    out.write.mode("overwrite").options(**CSV_OPTIONS, **bound).csv(path)


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    """Without ``multi_line``, many tasks share a large file."""
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read header CSV and select ``schema``'s columns *by header name*.

    Every field is read as text first (a Spark CSV schema binds by position,
    so a declared schema must not be applied to a wide file), then cast to its
    declared type.  Only an empty field is null; the text ``NA`` stays text.
    The text ``NaN`` of a floating column becomes null. Set ``multi_line`` for files with line
    breaks in fields; each is then read by one task.
    """
    from climaframe.sources.panels import select_declared

    return select_declared(_csv_reader(spark, multi_line).csv(path), schema)


def _parsed(name: str, dtype: T.DataType) -> Column:
    """A text field as its declared type, or null if it does not parse. Casts alone would
    read 2020.5 as the integer 2020 and 1d as a double."""
    text = F.col(f"`{name}`")
    value = text.try_cast(dtype)
    if isinstance(dtype, T.IntegralType):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), value)
    if isinstance(dtype, T.FractionalType):
        return F.when(~text.rlike(r"[0-9.][dDfF]$"), value)
    return value


def _csv_text(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    """All fields as text, named by position."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return _csv_reader(spark, multi_line).schema(as_text).option("enforceSchema", "true").csv(path)


def load_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Bulk-load header CSV into ``schema`` by position.

    The header line is skipped, an empty field is null, and any field that does
    not parse as its type fails the whole load: every action raises, whichever columns
    it reads, and no rows are returned. ``csv_faults`` lists such fields.
    """
    text = _csv_text(spark, path, schema, multi_line)
    typed = {f.name: _parsed(f.name, f.dataType) for f in schema.fields}
    bad = reduce(lambda a, b: a | b, [F.col(f"`{n}`").isNotNull() & value.isNull() for n, value in typed.items()])
    checked = text.where(F.when(bad, F.raise_error(F.lit("a field does not parse as its declared type")).cast("boolean"))
                         .otherwise(F.lit(True)))
    return checked.select(*[value.alias(n) for n, value in typed.items()])


def csv_faults(spark: SparkSession, path: str, schema: T.StructType, context: Sequence[str] = (),
               multi_line: bool = False) -> DataFrame:
    """Every field of header CSV files that keeps ``load_csv_typed`` from loading them.

    One row for each: file, the row's ``context`` columns as text, column_name and value, the field's text. An
    empty field is null, never bad.
    """
    text = _csv_text(spark, path, schema, multi_line).select("*", F.col("_metadata.file_path").alias("file"))
    bad = [F.when(F.col(f"`{f.name}`").isNotNull() & _parsed(f.name, f.dataType).isNull(),
                  F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("value")))
           for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    return text.select("file", *context, F.inline(F.array_compact(F.array(*bad))))


def load_csv_checked(spark: SparkSession, path: str, schema: T.StructType, target: str, context: Sequence[str] = (),
                     multi_line: bool = False) -> DataFrame:
    """Store the typed rows of all CSV files under ``path`` at ``target``, unless a field is bad.

    Returns ``csv_faults``. With any fault, no row of any file is loaded.
    """
    faults = csv_faults(spark, path, schema, context, multi_line)
    if faults.isEmpty():
        load_csv_typed(spark, path, schema, multi_line).write.mode("overwrite").parquet(target)
    return faults


# ---------------------------------------------------------------------------
# Nested document collections
# ---------------------------------------------------------------------------


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole collection at ``path`` with ``docs``.

    Each file covers its own range of ``_id`` and is sorted by it, so Parquet
    statistics let a key lookup skip most of the collection.  ``fmt`` may be
    ``parquet`` or ``json`` (JSON Lines).
    """
    ordered = docs.select(*S.DOCUMENT_SCHEMA.fieldNames()).repartitionByRange("_id").sortWithinPartitions("_id")
    ordered.write.mode("overwrite").format(fmt).save(path)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored collection with its declared nested schema."""
    return spark.read.schema(S.DOCUMENT_SCHEMA).format(fmt).load(path)


# ---------------------------------------------------------------------------
# Warehouse tables
# ---------------------------------------------------------------------------


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, partitioned: bool = True) -> None:
    """Replace one stored table.

    Warehouse tables keyed by year are written partitioned by ``ano`` (unless
    ``partitioned`` is false, as for staged copies that are only read whole).
    The rebalance hint lets AQE split large years and merge small ones before
    the write, so no year becomes one oversized task and no task writes a
    small file into every year.
    """
    table = S.TABLES.get(name)
    layout = table.partition_columns if (table and partitioned) else ()
    parts = [c for c in layout if c in df.columns]
    # Static overwrite also removes the years that the new table lacks, whatever the session says.
    writer = ((df.hint("rebalance", *parts) if parts else df).write.mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a stored table back with the schema it was written with.

    The schema is given rather than inferred: an empty partitioned table has
    no data files to infer from, and partition columns would otherwise come
    back last and with an inferred type.
    """
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored warehouse table with its declared schema and column order."""
    table = S.TABLES[name]
    return (spark.read.schema(table.spark_schema).parquet(table_path(root, name))
            .select(*table.column_names))


def read_warehouse(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All 13 stored tables: those of the latest published version, or of the one with the
    number ``version``. A folder without versions holds each table under its name."""
    snapshot = read_snapshot(spark, root, version)
    if snapshot is None and version is not None:
        raise ValueError(f"no version {version} of the warehouse at {root}")
    folders = {name: snapshot.folders[name].removesuffix(f"/{name}") for name in S.LOAD_ORDER} if snapshot else {}
    return {name: read_table(spark, f"{root.rstrip('/')}/{folders.get(name, '')}", name) for name in S.LOAD_ORDER}


def write_tables(tables: dict[str, DataFrame], root: str, partitioned: bool = True,
                 parallelism: int = 8) -> None:
    """Write each table under ``root``.

    The writes are independent Spark jobs, submitted from a few threads so small
    tables do not wait behind large ones.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = [pool.submit(write_table, df, root, name, partitioned) for name, df in tables.items()]
        for future in futures:
            future.result()


def stage_tables(tables: dict[str, DataFrame], staging_dir: str, parallelism: int = 8) -> dict[str, DataFrame]:
    """Write each table under ``staging_dir`` and return readers of the staged copies.

    Staged copies cut the lineage and are read whole, so they are not
    partitioned by year.
    """
    spark = next(iter(tables.values())).sparkSession
    write_tables(tables, staging_dir, partitioned=False, parallelism=parallelism)
    return {name: read_stored(spark, staging_dir, name, df.schema) for name, df in tables.items()}
