"""Connected components on chains, hubs and noise."""

from climaframe.llm.graph import connected_components


def test_components_of_chains_hubs_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(500, i) for i in range(501, 600)]
    edges = spark.createDataFrame([*chain, *hub, (7, 7), (9, 8), (8, 9), (-5, 8), (700, 550)], "a long, b long")
    want = {i: 100 for i in range(100, 141)} | {i: 500 for i in (*range(500, 600), 700)} | {9: -5, 8: -5, -5: -5}
    rows = connected_components(edges).collect()
    assert len(rows) == len(want) and {r.node: r.component for r in rows} == want
    assert connected_components(edges.limit(0)).count() == 0
