"""Embedding near-duplicates by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm.common import join_groups, pair_cells, stage
from climaframe.llm.graph import connected_components, local_roots
from climaframe.sources.panels import read_input

PLANES = 12
TABLES = 20
SEED = 20
UNIT_ROWS = 1_000
CHUNK_ROWS = 1_500


def _planes(dimension: int, tables: int, planes: int) -> np.ndarray:
    return np.random.default_rng([SEED, dimension]).standard_normal((dimension, tables * planes))


def sign_hashes(vectors: DataFrame, tables: int, planes: int) -> DataFrame:
    """Add ``signs``: for each table, the sides of its hyperplanes that the vector lies on, as bits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(planes)
        for batch in batches:
            for dimension, rows in batch.groupby(batch["vector"].map(len)):
                x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
                sides = (x @ _planes(dimension, tables, planes) > 0).reshape(len(x), tables, planes)
                yield rows.assign(signs=list((sides @ weights).astype(np.int32)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInPandas(run, f"{kinds}, signs array<int>")


def _cell_links(part: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one cell: per vector, the number of new ones, copies included, and the lowest node it reaches.

    A pair counts in the first table where its hashes agree, and in the cell of its own
    two chunks, so each is counted once.
    """
    part = part.sort_values(["sign", "node"], ignore_index=True)
    nodes, chunk, table = part["node"].to_numpy(), part["chunk"].to_numpy(), part["table"].iat[0]
    across = part["left"].iat[0] != part["right"].iat[0]
    found = []
    starts = np.flatnonzero(np.r_[True, np.diff(part["sign"].to_numpy()) != 0, True])
    for a, b in zip(starts, starts[1:]):
        if b - a < 2:
            continue
        by_length: dict[int, list[int]] = {}
        for k in range(a, b):
            by_length.setdefault(len(part["vector"].iat[k]), []).append(k)
        for members in map(np.array, by_length.values()):
            x = np.stack(part["vector"].to_numpy()[members]).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            i, j = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            found.append((members[i], members[j]))
    if not found:
        return pd.DataFrame({"node": [], "links": [], "root": []})
    i, j = (np.concatenate(side) for side in zip(*found))
    signs = np.stack(part["signs"].to_numpy())
    new = np.ones(len(i), dtype=bool) if not across else chunk[i] != chunk[j]
    for earlier in range(table):
        new &= signs[i, earlier] != signs[j, earlier]
    copies = part["copies"].to_numpy()
    links = (np.bincount(i[new], copies[j[new]], len(nodes)) + np.bincount(j[new], copies[i[new]], len(nodes))).astype(np.int64)
    root = local_roots(len(nodes), i, j)
    kept = np.unique(np.concatenate([i, j]))
    return pd.DataFrame({"node": nodes[kept], "links": links[kept], "root": nodes[root[kept]]})


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, tables: int = TABLES, planes: int = PLANES,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and label the connected groups.

    Vectors that lie on the same side of all ``planes`` random hyperplanes of one of the
    ``tables`` hash tables are compared by exact double-precision cosine. At a cosine of
    0.9 the default settings find 97 % of the pairs, and more above it. Raise ``planes``
    by one, and ``tables`` by a sixth, for every doubling of the rows beyond some millions.

    ``key`` must be an integer without repeats. Returns ``key``, n_links (vectors linked
    directly), component_id (smallest key reachable, itself included) and kept (whether
    the row is that smallest one). Identical vectors link like others, but are compared with the
    rest once, however many there are. Null, empty and zero
    vectors and those with null or non-finite components link with nothing; vectors of
    different lengths never link. Other columns of ``vectors`` are not read.
    """
    ids = vectors.select(key)
    finite = ("size({0}) > 0 and forall({0}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
              " and exists({0}, x -> x <> 0)").format("vector")
    usable = vectors.select(F.col(key).cast("long").alias("node"), F.col(vector).alias("vector")).where(finite)
    usable = usable.withColumn("digest", F.concat_ws(",", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    distinct = (usable.groupBy("digest").agg(F.min("node").alias("node"), F.any_value("vector").alias("vector"),
                                             F.count("*").alias("copies")))
    hashed = stage(sign_hashes(distinct, tables, planes), "embedding-signs")
    units = max(1, -(-hashed.count() // UNIT_ROWS))
    keyed = (hashed.drop("digest").select("*", F.posexplode("signs").alias("table", "sign"))
             .withColumn("unit", F.pmod(F.xxhash64("sign"), F.lit(units))))
    cells = pair_cells(keyed, ["table", "unit"], "node", CHUNK_ROWS)
    linked = stage(cells.groupBy("table", "unit", "left", "right")
                   .applyInPandas(lambda part: _cell_links(part, threshold), "node long, links long, root long"),
                   "embedding-links")
    counts = linked.groupBy("node").agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = stage(hashed.select("digest", "node", "copies").join(counts.join(groups, "node", "left"), "node", "left")
                   .select("digest", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "node").alias("component")), "embedding-groups")
    found = join_groups(usable.select("node", "digest"), groups, "digest", "copies", "node")
    component = F.coalesce("component", key)
    return (ids.join(found, F.col(key) == F.col("node"), "left")
            .select(key, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), (component == F.col(key)).alias("kept")))


def embedding_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings at a cosine of 0.9 or more."""
    return link_embeddings(read_input(spark, data_dir, "embeddings"), threshold=0.9)
