"""Exact copies against a plain grouping in Python."""

import hashlib
from collections import defaultdict

import numpy as np

from climaframe.llm.exact_copies import drop_exact_copies, exact_copies_job, find_exact_copies

TEXTS = [None, "", "Abc", "aBC", "abd", "É", "é", "x" * 5000, "X" * 5000, "x" * 4999 + "y", "abc", "  abc", "\n",
         *["copy Me"] * 40, "alone"]


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_texts_and_keeps_the_largest_key(spark, scratch):
    rows = [(i * 3, t, "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, digest string").write.parquet(f"{scratch}/documents.parquet")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[normal(t)].append(i)
    want = {i: (max(groups[normal(t)]), len(groups[normal(t)]), i == max(groups[normal(t)]),
                hashlib.sha256(normal(t).encode()).hexdigest()) for i, t, _ in rows}
    assert {r.doc_id: tuple(r)[1:] for r in exact_copies_job(spark, scratch).collect()} == want


def test_a_full_filter_changes_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50} {'z' * (i % 7)}") for i in range(400)], "doc_id long, text string")
    small = find_exact_copies(docs, filter_bits=64, prefix_chars=2)
    assert sorted(small.collect()) == sorted(find_exact_copies(docs).collect())
    assert find_exact_copies(docs.limit(0)).count() == 0


def test_rows_that_share_a_key(spark, scratch):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "a"), (3, "d"), (4, "e"), (4, "E"), (4, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = [(1, "b"), (2, "c"), (3, "a"), (3, "d"), (4, "e")]
    assert sorted((r.doc_id, r.text.lower()) for r in drop_exact_copies(docs).collect()) == want
    found = exact_copies_job(spark, scratch).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in "abcde"}
    assert sorted((r.doc_id, digest[r.text_sha256]) for r in found) == sorted((i, t.lower()) for i, t in rows)
    assert sorted((r.doc_id, digest[r.text_sha256]) for r in found if r.kept) == want


def test_groups_are_joined_without_a_hot_task(spark, scratch):
    from pyspark.sql import functions as F

    from climaframe.llm.common import join_groups

    rows = spark.range(20_000).select(F.col("id").alias("row"), F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 5_000).cast("string")).alias("key"))
    rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 2").write.parquet(f"{scratch}/groups")
    groups = spark.read.parquet(f"{scratch}/groups")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = join_groups(rows, groups, "key", "n", "row")
        sizes = [r[0] for r in found.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert max(sizes) < 2 * np.median(sizes)
        assert sorted(found.collect()) == sorted(rows.join(groups, "key", "left").select("row", "key", "n").collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
