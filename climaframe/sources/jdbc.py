"""Publishing warehouse tables to an external relational database over JDBC.

Writes run in parallel, one connection per partition.  Reads of a fact table
are split on the year column so each task fetches one year range; the range
bounds come from one small ``min``/``max`` query pushed to the database.
The driver jar of the target database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                   mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write each table to the database under its own name."""
    props = {"batchsize": str(batch_size), **properties}
    for name, df in tables.items():
        df.write.jdbc(url, name, mode=mode, properties=props)


def year_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                column: str = "ano") -> tuple[int, int] | None:
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def read_by_year(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                 partitions: int = 16, column: str = "ano") -> DataFrame:
    """Read a table back, partitioned into ``partitions`` ranges of ``column``."""
    bounds = year_bounds(spark, url, table, properties, column)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(partitions, hi - lo + 1)), properties=properties)
