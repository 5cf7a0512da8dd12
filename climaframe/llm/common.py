"""Helpers shared by the corpus operators: ASCII lower-casing, staging and block pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaframe.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work above it, and
    gives the planner measured sizes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pair_cells(rows: DataFrame, unit: list[str], spread: str, chunk_rows: int) -> DataFrame:
    """Cut oversized units into chunks and deal each pair of chunks to a cell of its own.

    Rows that must be compared with one another share the columns ``unit``. A unit of at
    most ``chunk_rows`` rows becomes one cell. A larger one is dealt into chunks by the
    hash of ``spread``, and every two chunks meet in one cell, so all its pairs are still
    compared but no task holds more than two chunks. Adds ``chunk`` (the row's own),
    ``left`` and ``right`` (the cell's chunks, left <= right). ``rows`` should be staged:
    it is read twice.
    """
    counts = stage(rows.groupBy(*unit).agg(F.count("*").alias("_rows")), "unit-sizes")
    chunks = F.ceil(F.col("_rows") / chunk_rows).cast("int")
    return (rows.join(counts, unit)
            .withColumn("_chunks", chunks)
            .withColumn("chunk", F.pmod(F.xxhash64(F.lit(7), spread), F.col("_chunks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
            .withColumn("left", F.least("chunk", "_other"))
            .withColumn("right", F.greatest("chunk", "_other"))
            .drop("_rows", "_chunks", "_other"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str, share: int = 1000) -> DataFrame:
    """Left join ``rows`` to the one row that ``groups`` has for their ``key``, a string.

    ``size`` is the column of ``groups`` with each group's number of rows. Fewer than ``share``
    groups can hold over 1/``share`` of these rows each. They are broadcast, so that no frequent
    key is sent to one task; their rows are dealt by ``spread`` if the rest needs a shuffle.
    ``groups`` should be staged, so that Spark can tell its size.
    """
    payload = [c for c in groups.columns if c != key]
    total = groups.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) * share > total
    often = groups.where(frequent).select(key, F.struct(*payload).alias("_often"))
    rest = groups.where(~frequent).select(F.col(key).alias("_key"), F.struct(*payload).alias("_rest"))
    apart = F.concat(F.lit("not in the rest: "), F.xxhash64(spread).cast("string"))
    found = (rows.join(F.broadcast(often), key, "left")
             .withColumn("_key", F.when(F.col("_often").isNull(), F.col(key)).otherwise(apart))
             .join(rest, "_key", "left").withColumn("_found", F.coalesce("_often", "_rest")))
    return found.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in payload])


def without_rows(docs: DataFrame, gone: DataFrame, keys: list[str], bits: int = 1 << 23) -> DataFrame:
    """Left anti join of ``docs`` to ``gone`` that shuffles next to none of the rows that stay.

    A broadcast bit set of fixed size tells for most rows that their keys are not in ``gone``; only the
    others are joined. It fills up as ``gone`` outgrows ``bits``, and the join then does more of the work.
    ``gone`` should be staged; ``docs`` is scanned twice. Rows with a null key stay.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits))
    filled = (gone.select(bit.alias("_bit")).groupBy(F.expr("_bit div 64").alias("_word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_filled")))
    marked = (docs.withColumn("_bit", bit).withColumn("_word", F.expr("_bit div 64"))
              .join(F.broadcast(stage(filled, "gone-rows")), "_word", "left")
              .withColumn("_maybe", F.expr("_filled is not null and getbit(_filled, cast(_bit % 64 as int)) = 1")))
    # Spark would push an anti join below the bit set, to all rows; an outer join stays above it.
    doubtful = marked.where("_maybe").join(gone.select(*keys, F.lit(True).alias("_gone")), keys, "left").where("_gone is null")
    return marked.where("not _maybe").select(*docs.columns).unionByName(doubtful.select(*docs.columns))
