"""Latest-version merges: batch upserts and the streaming ingest."""

from __future__ import annotations

import os

from conftest import RELEASE_1, RELEASE_2, collect_set, make_co2
from pyspark.sql import functions as F

from climaframe.operators.versions import latest_versions
from climaframe.plans.releases import apply_release, merge_releases, read_current, upsert_releases
from climaframe.sources.panels import read_input
from climaframe.streaming.releases import release_totals, run_release_stream


def _panel(spark, data_root):
    return read_input(spark, os.path.join(data_root, "odd"), "co2_panel")


def test_latest_versions_semilattice(spark, data_root):
    panel = _panel(spark, data_root)
    a, b = panel.randomSplit([0.5, 0.5], seed=7)
    whole = collect_set(latest_versions(panel))
    assert collect_set(latest_versions(latest_versions(a).unionByName(latest_versions(b)))) == whole
    assert collect_set(latest_versions(latest_versions(panel).unionByName(panel))) == whole


def test_upsert_is_order_and_split_independent(spark, data_root, scratch):
    panel = _panel(spark, data_root)
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    stored, incoming = panel.where(F.col("released_at") < cut), panel.where(F.col("released_at") >= cut)
    first, second = incoming.randomSplit([0.3, 0.7], seed=3)
    merged = upsert_releases(spark, [stored, second, first], f"{scratch}/s1", f"{scratch}/t1")
    expected = collect_set(merge_releases(panel))
    assert collect_set(merged) == expected
    # Re-applying a batch under its own id, or under a new one, changes nothing.
    apply_release(second, f"{scratch}/s1", 1)
    apply_release(first, f"{scratch}/s1", 99)
    assert collect_set(read_current(spark, f"{scratch}/s1")) == expected


def test_late_older_rows_never_replace_newer(spark, scratch):
    newer = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, coal_co2=2.0, released_at=RELEASE_2)])
    older = make_co2(spark, [dict(country="A", iso_code="AAA", year=2020, coal_co2=1.0, released_at=RELEASE_1)])
    store = f"{scratch}/store"
    apply_release(newer, store, 0)
    apply_release(older, store, 1)
    (row,) = read_current(spark, store).collect()
    assert row["coal_co2"] == 2.0


def test_stream_ingest_survives_restart(spark, data_root, scratch):
    panel = _panel(spark, data_root)
    src = f"{scratch}/incoming"
    # Release files land newest first, so older versions arrive late.
    parts = panel.withColumn("_y", F.year("released_at"))
    years = sorted({r["_y"] for r in parts.select("_y").distinct().collect()}, reverse=True)
    for i, y in enumerate(years[:2]):
        parts.where(F.col("_y") == y).drop("_y").write.parquet(f"{src}/part{i}")
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    # Each release is a folder of part files; the stream reads the folders by glob.
    run_release_stream(spark, f"{src}/*", panel.schema, "*.parquet", store, ckpt, max_files_per_trigger=1)
    for i, y in enumerate(years[2:], start=2):
        parts.where(F.col("_y") == y).drop("_y").write.parquet(f"{src}/part{i}")
    # A restart with the same checkpoint picks up only the new files.
    current = run_release_stream(spark, f"{src}/*", panel.schema, "*.parquet", store, ckpt,
                                 max_files_per_trigger=2)
    assert collect_set(current) == collect_set(merge_releases(panel))
    totals = {r["year"]: r["entities"] for r in release_totals(current).collect()}
    assert sum(totals.values()) == merge_releases(panel).select("iso_code", "year").distinct().count()
