"""Packing against a plain best-fit search, and the laws of a packing."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from climaframe.llm.packing import pack, pack_documents


def plain_best_fit(sizes, sources, clusters, capacity):
    bins, placed = [], {}
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fits = [b for b in bins if b["room"] >= sizes[k] and not (sources[k] is not None and sources[k] in b["sources"])
                and not (clusters[k] is not None and clusters[k] in b["clusters"])]
        if not fits:
            bins.append({"room": capacity, "sources": set(), "clusters": set()})
            fits = bins[-1:]
        chosen = min(fits, key=lambda b: b["room"])
        placed[k] = chosen["room"]
        chosen["room"] -= sizes[k]
        chosen["sources"].add(sources[k])
        chosen["clusters"].add(clusters[k])
    return placed, len(bins)


def test_each_document_takes_the_tightest_bin_it_may_join():
    rng = random.Random(2)
    for _ in range(60):
        n, capacity = rng.randint(0, 60), rng.choice([1, 7, 16, 100])
        sizes = [rng.randint(0, capacity) for _ in range(n)]
        sources = [rng.choice([None, "hot", "hot", rng.random()]) for _ in range(n)]
        clusters = [f"c{i}" for i in range(n)]  # of one document each, so equally tight bins are alike
        bins = pack(sizes, [None] * n, clusters, capacity)
        room, want = defaultdict(lambda: capacity), plain_best_fit(sizes, [None] * n, clusters, capacity)
        for k in sorted(range(n), key=lambda k: -sizes[k]):
            assert room[bins[k]] == want[0][k]
            room[bins[k]] -= sizes[k]
        assert len(set(bins)) == want[1]
        together = defaultdict(list)
        for k, b in enumerate(pack(sizes, sources, [None] * n, capacity)):
            together[b].append(k)
        for members in together.values():
            named = [sources[k] for k in members if sources[k] is not None]
            assert len(named) == len(set(named)) and sum(sizes[k] for k in members) <= capacity


def test_every_word_is_placed_once_and_conflicts_are_kept(spark):
    rows = [(i, None if i % 50 == 0 else i * 7 % 90, None if i % 9 == 0 else f"s{i % 3}", i % 5, "x") for i in range(500)]
    docs = spark.createDataFrame(rows + [(900, 1_000, "s0", 1, "x"), (901, -4, None, None, "x")],
                                 "doc_id long, n int, source string, cluster int, batch string")
    placed = pack_documents(docs, F.col("n"), F.col("source"), F.col("cluster"), capacity=64, batch_rows=100).toPandas()
    source = {r.doc_id: (r.source, r.cluster) for r in docs.collect()}
    total = placed.groupby("doc_id")["length"].sum()
    assert len(total) == 502 and all(total[r.doc_id] == max(r.n or 0, 0) for r in docs.collect())
    for _, members in placed.sort_values("place").groupby("bin_id"):
        assert members["length"].sum() <= 64
        assert members["offset"].tolist() == (members["length"].cumsum() - members["length"]).tolist()
        for side in (0, 1):
            named = [source[d][side] for d in members["doc_id"] if source[d][side] is not None]
            assert len(named) == len(set(named))
    assert pack_documents(docs.limit(0), F.col("n"), F.col("source"), F.col("cluster")).count() == 0
