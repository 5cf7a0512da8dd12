"""Embedding links against all cosines."""

import numpy as np

from climaframe.llm import embeddings
from climaframe.llm.embeddings import link_embeddings


def vectors():
    rng = np.random.default_rng(5)
    rows = []
    for size in (60, 5, 3, 2, *[1] * 100):
        centre = rng.standard_normal(32)
        rows += [(centre + rng.standard_normal(32) * 0.12).astype(np.float32).tolist() for _ in range(size)]
    rows += [rows[0], rows[0], [x * 2 for x in rows[1]]]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0], [2.0]]
    return rows, odd


def expected(rows):
    x = np.array(rows, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    root = np.arange(len(x))
    while True:
        new = np.array([root[row].min() for row in near])
        if (new == root).all():
            return near.sum(axis=1) - 1, root
        root = new


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK_ROWS", 20)  # so that the large group is cut up
    rows, odd = vectors()
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(rows + odd)],
                                  "vec_id long, embedding array<float>, node int, table int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(table, tables=60, planes=8).collect()}
    links, root = expected(rows)
    want = {i: (int(n), int(r), bool(r == i)) for i, (n, r) in enumerate(zip(links, root))}
    want |= {len(rows) + k: (0, len(rows) + k, True) for k in range(6)}
    first = len(rows) + 6
    want |= {first: (1, first, True), first + 1: (1, first, False)}
    assert got == want
    assert link_embeddings(table.limit(0)).count() == 0


def test_default_settings_find_most_pairs_and_all_copies(spark):
    rng = np.random.default_rng(8)
    pairs = []
    for _ in range(300):  # pairs at a cosine of exactly 0.9 to 0.95 among unrelated vectors
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = rng.uniform(0.9001, 0.95)
        pairs += [a, cosine * a + np.sqrt(1 - cosine**2) * b]
    rows = [v.tolist() for v in pairs] + [pairs[0].tolist()] * 5_000
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_embeddings(table).collect()}
    found = [got[2 * k + 1].component_id == 2 * k for k in range(300)]
    assert np.mean(found) >= 0.9
    assert {got[k].component_id for k in range(600, 5_600)} == {0}
    assert {got[k].n_links for k in range(600, 5_600)} == {5_000 + found[0]}


def test_a_hot_group_of_copies_costs_one_row(spark, monkeypatch):
    seen = []
    cells = embeddings.pair_cells
    monkeypatch.setattr(embeddings, "pair_cells", lambda rows, *rest: seen.append(rows.count()) or cells(rows, *rest))
    table = spark.range(3_000).selectExpr("id AS vec_id", "if(id % 2 = 0, array(1D, 2D), array(cast(id AS double), -1D)) AS embedding")
    link_embeddings(table, tables=4)
    assert seen == [4 * 1_501]
