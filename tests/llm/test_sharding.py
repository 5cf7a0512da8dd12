"""Shard planning against an exhaustive search, and the laws of a placement."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

from climaframe.llm.sharding import assign_shards, shard_cuts


def largest(sizes, cuts):
    edges = [0, *cuts, len(sizes)]
    return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))


def test_cuts_reach_the_smallest_possible_largest_shard():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        best = min(largest(sizes, c) for n in range(shards) for c in combinations(range(1, len(sizes)), n))
        cuts = shard_cuts(sizes, shards)
        assert len(cuts) < shards and largest(sizes, cuts) == best


def test_an_oversized_group_leaves_the_other_shards_even():
    for at in (0, 1, 5000, 9999):
        for heavy in ({at: 5000}, {at: 600}, {at: 5000, 7000: 2000}):
            sizes = [heavy.get(i, 1) for i in range(10_000)]
            edges = [0, *shard_cuts(sizes, 40), len(sizes)]
            rest = sorted(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))[:-len(heavy)]
            fair = sum(rest) / (40 - len(heavy))
            assert len(edges) == 41 and rest[-1] < 1.2 * fair and (rest[0] > 0.8 * fair or at == 1)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = [None, "", "é" * 10, *["same text"] * 300, *[f"text {i}" * (i % 9) for i in range(2000)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = assign_shards(docs, 7, rows_per_cell=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, homes, weight = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
        weight[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert set(slots) == set(range(7)) and max(weight.values()) < 1.1 * sum(weight.values()) / 7


def test_empty_table_and_more_shards_than_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert assign_shards(docs.limit(0), 5).count() == 0
    assert {r.slot for r in assign_shards(docs, 50).collect()} == {0}
