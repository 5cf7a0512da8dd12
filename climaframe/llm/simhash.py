"""SimHash near-duplicates, found with a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm.common import pair_cells, stage
from climaframe.llm.graph import connected_components, local_roots
from climaframe.sources.panels import read_input

SEED = 42
FAN_OUT = 8  # children of an index node
UNIT_ROWS = 500  # rows that one part of the search gets on average
CHUNK_ROWS = 1_000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased and words end at ASCII white space. A bit is set when more than
    half of the shingles' XXH64 values have it. A text with fewer words than a shingle is
    one shingle; a null text or one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = list(zip(starts, ends[min(shingle_words, len(words)) - 1:]))
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans[i:i + HASHES_AT_ONCE]],
                          dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bits) for every row; ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64,
                               batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [key, "bits"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, bits long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all values that differ in at most ``max_bits`` bits.

    ``bits`` must be in Gray order, where neighbours share most bits. Each index node
    stands for ``FAN_OUT`` nodes below it and keeps the bits that they all share. Two
    nodes whose shared bits already differ too often are dropped with everything below.
    """
    pattern, shared = [bits], [np.full(len(bits), ~np.uint64(0))]
    while len(pattern[-1]) > FAN_OUT:
        starts = np.arange(0, len(pattern[-1]), FAN_OUT)
        ones = np.bitwise_and.reduceat(pattern[-1] & shared[-1], starts)
        zeros = np.bitwise_and.reduceat(~pattern[-1] & shared[-1], starts)
        pattern.append(ones)
        shared.append(ones | zeros)
    i, j = np.triu_indices(len(pattern[-1]))
    children = np.arange(FAN_OUT)
    for level in range(len(pattern) - 1, -1, -1):
        apart = (pattern[level][i] ^ pattern[level][j]) & shared[level][i] & shared[level][j]
        near = np.bitwise_count(apart) <= max_bits
        i, j = i[near], j[near]
        if level:
            below = len(pattern[level - 1])
            i = np.repeat((i[:, None] * FAN_OUT + children), FAN_OUT, axis=1).ravel()
            j = np.tile(j[:, None] * FAN_OUT + children, FAN_OUT).ravel()
            inside = (i <= j) & (j < below)
            i, j = i[inside], j[inside]
    return i[i < j], j[i < j]


def _agreeing_blocks(max_bits: int) -> list[int]:
    """Masks of which two values within ``max_bits`` bits agree on one at least.

    The 64 bits fall into ``max_bits`` + 2 blocks. Differences touch ``max_bits`` blocks at
    most, so two blocks agree; each mask covers two.
    """
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Connected components of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has the columns node and bits, each fingerprint once. Returns (node,
    component) for the nodes that have a partner. Values that can be partners share one of
    the keys of ``_agreeing_blocks``; rows are dealt by key, and each part searches its own
    index. Only a spanning forest of each part's links is kept.
    """
    total = prints.count()
    units = max(1, -(-total // UNIT_ROWS))
    signed = [m - (1 << 64) if m >> 63 else m for m in _agreeing_blocks(max_bits)]
    keyed = stage(prints.select("node", "bits", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed]))
                                .alias("mask", "kept"))
                  .withColumn("unit", F.pmod(F.xxhash64(F.col("bits").bitwiseAND(F.col("kept"))), F.lit(units)))
                  .drop("kept"), "simhash-keys")

    def search(part: pd.DataFrame) -> pd.DataFrame:
        bits = part["bits"].to_numpy().view(np.uint64)
        order = np.argsort(gray_rank(bits))
        nodes = part["node"].to_numpy()[order]
        i, j = close_pairs(bits[order], max_bits)
        root = local_roots(len(nodes), i, j)
        linked = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    cells = pair_cells(keyed, ["mask", "unit"], "node", CHUNK_ROWS)
    edges = cells.groupBy("mask", "unit", "left", "right").applyInPandas(search, "a long, b long")
    return connected_components(edges)


def find_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Fingerprint every row and group rows linked by fingerprints at most ``max_bits`` bits apart.

    ``key`` must be an integer. Returns ``key``, fingerprint (16 hex digits) and
    component_id, the smallest key of the row's group. Links are transitive. Texts without
    words have the fingerprint zero and link like any other. Rows that repeat a key stay,
    each with its own fingerprint. Other columns of ``docs`` are not read.
    """
    rows = stage(fingerprints(docs, shingle_words, key, text), "simhash-rows")
    prints = stage(rows.groupBy("bits").agg(F.min(key).cast("long").alias("node")), "simhash-prints")
    groups = stage(prints.join(link_fingerprints(prints, max_bits), "node", "left")
                   .select("bits", F.coalesce("component", "node").alias("component_id")), "simhash-groups")
    return (rows.join(groups, "bits")
            .select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all stored documents: three-word shingles, at most three bits apart."""
    return find_near_copies(read_input(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
