"""Exact deduplication by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from climaframe.llm.common import join_groups, lower_ascii, stage, without_rows
from climaframe.sources.panels import read_input

PREFIX_CHARS = 256
FILTER_BITS = 1 << 23


def _content(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def text_digest(text: str) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as lowercase hex; null counts as empty."""
    return F.sha2(lower_ascii(_content(text)), 256)


def _shared(docs: DataFrame, key: Column, bits: int) -> DataFrame:
    """A bit set of the keys that more than one row has, as (word, bits) rows.

    It has at most ``bits`` / 64 rows whatever the input, so it can be broadcast. Keys may
    share a bit; that only lets through rows which the next level tells apart.
    """
    return (docs.groupBy(key.alias("key")).agg(F.count("*").alias("n")).where("n > 1")
            .select(F.pmod("key", F.lit(bits)).alias("bit"))
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")))


def _survivors(docs: DataFrame, key: Column, shared: DataFrame, bits: int) -> DataFrame:
    return (docs.withColumn("_bit", F.pmod(key, F.lit(bits)))
            .withColumn("word", F.expr("_bit div 64"))
            .join(F.broadcast(shared), "word")
            .where("getbit(bits, cast(_bit % 64 as int)) = 1")
            .drop("_bit", "word", "bits"))


def find_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      prefix_chars: int = PREFIX_CHARS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Group the rows whose texts are equal once A-Z is lower-cased.

    Level one groups by byte length, level two by a hash of length and first
    ``prefix_chars`` characters; only rows whose group has company at both levels have
    their full text hashed. What survives a level is kept as a bit set of fixed size and
    broadcast, so texts are never shuffled; only lengths, hashes and keys are.

    Returns ``key``, keep_id (the largest key of the group), group_size and digest for the
    rows of groups of two or more; every other row is unique. A null text equals an empty
    one. Of repeated keys, each row counts. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(key), _content(text).alias("content"))
    length = F.xxhash64(F.octet_length("content"))
    prefix = F.xxhash64(F.octet_length("content"), lower_ascii(F.substring("content", 1, prefix_chars)))

    same_length = stage(_shared(rows, length, filter_bits), "copies-length")
    rows = _survivors(rows, length, same_length, filter_bits)
    same_prefix = stage(_shared(rows, prefix, filter_bits), "copies-prefix")
    rows = _survivors(rows, prefix, same_prefix, filter_bits)

    digests = stage(rows.select(key, text_digest("content").alias("digest")), "copies-digest")
    groups = stage(digests.groupBy("digest")
                   .agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
                   .where("group_size > 1"), "copies-groups")
    return (join_groups(digests, groups, "digest", "group_size", key).where("keep_id is not null")
            .select(key, "keep_id", "group_size", "digest"))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts: one with the largest key.

    Rows are told apart by key and text, so another text under the same key stays.
    """
    copies = find_exact_copies(docs, key, text)
    each = stage(copies.groupBy(key, F.col("digest").alias("_digest"))
                 .agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("n")), "copies-rows")
    rows, pair = docs.withColumn("_digest", text_digest(text)), [key, "_digest"]
    several = stage(each.where((F.col(key) == F.col("keep_id")) & (F.col("n") > 1)).select(*pair), "copies-repeated")
    others = stage(each.where((F.col(key) != F.col("keep_id")) | (F.col("n") > 1)).select(*pair), "copies-gone")
    return (without_rows(rows, others, pair).select(*docs.columns)
            .unionByName(rows.join(several, pair, "left_semi").dropDuplicates(pair).select(*docs.columns)))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its group of equal texts, the row to keep and its text's digest."""
    docs = read_input(spark, data_dir, "documents")
    copies = find_exact_copies(docs).withColumnRenamed("digest", "text_sha256").dropDuplicates(["doc_id", "text_sha256"])
    nth = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id"))
    return (docs.select("doc_id", text_digest("text").alias("text_sha256"))
            .join(copies, ["doc_id", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    ((F.coalesce("keep_id", "doc_id") == F.col("doc_id")) & (nth == 1)).alias("kept"), "text_sha256"))
