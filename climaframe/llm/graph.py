"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.llm.common import stage

SALTS = 32


def _lowest_neighbour(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Join each edge (u, v) to the lowest neighbour ``m`` of u.

    A hub's edges are dealt over ``SALTS`` join keys, so no task gets a whole hub. The
    salted side grows with the graph, so it is merged and never broadcast.
    """
    salted = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
            .join(salted.hint("merge"), ["u", "salt"]).select("u", "v", "m"))


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the smallest node it can reach.

    ``edges`` has the integer columns ``a`` and ``b``; self-loops, repeated and reversed
    edges are fine. Returns (node, component) for every node that has an edge to another
    node; an empty edge list gives no rows.

    Alternates large-star and small-star steps: each node links its neighbours to the
    lowest of them, until every node points at its component's smallest node. Every
    round is staged in the shared checkpoint folder.
    """
    links = stage(edges.where("a <> b")
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  "components")
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (_lowest_neighbour(both, lowest).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (_lowest_neighbour(large, lowest)
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        links = stage(small, "components")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and the links left[k]-right[k]: each node's smallest reachable node."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
