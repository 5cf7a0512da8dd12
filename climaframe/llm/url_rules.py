"""URL filter: judge addresses by host and path rules found through hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm.common import lower_ascii
from climaframe.sources.panels import read_input

# Host, path and verdict of each rule of the stored pages' filter.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
HASH_PREFIX = 8  # hex digits of a digest that the join compares


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Find the rule that decides each URL.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The longest host-and-path
    wins; of equally long ones, the longer host, then the smallest verdict.

    Each URL is expanded into the host suffixes and path prefixes that have the shape
    (number of labels, path length) of some rule. Their digests meet the rules' in an
    equi-join on a short prefix, then the full digests are compared. The number of
    expressions per URL is the number of rule shapes, however many rules there are.

    Returns ``key``, host, path, rule (host and path, null if none fits) and verdict
    (``default`` if none fits), one row per distinct key and URL. A null URL, or one
    without ``://``, has an empty host and path and fits no rule. Other columns of
    ``pages`` are not read.
    """
    rules = (rules.where("host <> '' and path is not null")
             .select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").distinct())
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    known = (rules.withColumn("rule", F.concat("host", "path"))
             .withColumn("rule_digest", F.sha2("rule", 256))
             .select(F.substring("rule_digest", 1, HASH_PREFIX).alias("short"), "rule_digest",
                     F.struct(F.length("rule").alias("chars"), F.length("host").alias("host_chars"),
                              F.col("rule"), F.col("verdict")).alias("found")))

    split = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    expressions = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when((F.col("host") != "") & (_labels(F.col("host")) >= s.labels) & (F.length("path") >= s.chars),
               F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in shapes]))
    judged = (split.withColumn("digest", F.explode_outer(F.transform(expressions, lambda e: F.sha2(e, 256))))
              .withColumn("short", F.substring("digest", 1, HASH_PREFIX))
              .join(known, "short", "left")
              .groupBy(key, "host", "path")
              .agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))).alias("found")))
    return judged.select(key, "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every stored page by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_input(spark, data_dir, "pages"), rules)
