"""Best-fit packing of documents into training sequences, kept apart by source and duplicates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm.common import stage
from climaframe.sources.panels import read_input

CAPACITY = 2_048
BATCH_ROWS = 2_000


class BinIndex:
    """Open bins ordered by the room they have left, each with a bitmap of what it holds.

    Bins of equal room share a leaf of a binary tree. A tree node keeps the bits that all
    bins below it have in common: a document with one of these bits fits none of them.
    """

    EMPTY = -1  # all bits set: nothing below fits anything

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.common = [self.EMPTY] * (2 * self.leaves)
        self.bins: list[dict[int, list[int]]] = [{} for _ in range(self.leaves)]

    def _refresh(self, room: int) -> None:
        bits = self.EMPTY
        for bitmap in self.bins[room]:
            bits &= bitmap
        node = room + self.leaves
        while node and self.common[node] != bits:
            self.common[node] = bits
            bits &= self.common[node ^ 1] if node > 1 else bits
            node >>= 1

    def put(self, room: int, bitmap: int, number: int) -> None:
        self.bins[room].setdefault(bitmap, []).append(number)
        self._refresh(room)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest bin (room, bitmap, number) with room for ``size`` and none of ``bits``."""
        node = size + self.leaves
        while True:
            fits = self.common[node] != self.EMPTY and not self.common[node] & bits
            if fits and node < self.leaves:
                node *= 2
                continue
            if fits:
                room = node - self.leaves
                for bitmap, numbers in self.bins[room].items():
                    if not bitmap & bits:
                        number = numbers.pop()
                        if not numbers:
                            del self.bins[room][bitmap]
                            self._refresh(room)
                        return room, bitmap, number
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1


def pack(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin number of each document, largest first, each into the tightest bin that it may join.

    A bin holds at most one document of a source and one of a cluster; None joins any.
    """
    bit: dict[tuple, int] = {}
    bits = [sum(1 << bit.setdefault(k, len(bit)) for k in (("source", s), ("cluster", c)) if k[1] is not None)
            for s, c in zip(sources, clusters)]
    index, placed, opened = BinIndex(capacity), [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room, bitmap, placed[k] = index.take(sizes[k], bits[k]) or (capacity, 0, opened)
        opened += placed[k] == opened
        index.put(room - sizes[k], bitmap | bits[k], placed[k])
    return placed


def pack_documents(docs: DataFrame, size: Column, source: Column, cluster: Column, capacity: int = CAPACITY,
                   key: str = "doc_id", batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Pack every document into sequences of ``capacity``, best fit first.

    A document longer than ``capacity`` is cut into pieces of that length and a rest. A
    sequence holds at most one piece of a source and one of a duplicate cluster. Pieces are
    dealt by a hash of ``key`` into batches of about ``batch_rows``, each packed on its own,
    so a source with a third of all rows is spread like any other.

    Returns ``key``, piece (from 0), start and length within the document, bin_id, and place
    and offset within the bin. A null or negative size counts as zero and still gets a place; a null source
    or cluster conflicts with nothing. Rows that repeat a key are placed each. Other columns
    of ``docs`` are not read.
    """
    whole = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    rows = stage(docs.select(F.col(key), whole.alias("whole"), F.xxhash64(source).alias("source"),
                             source.isNotNull().alias("has_source"), F.xxhash64(cluster).alias("cluster"),
                             cluster.isNotNull().alias("has_cluster"))
                 .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
                     F.ceil(F.col("whole") / capacity) - 1, F.lit(0)).cast("long"))))
                 .select(key, "piece", (F.col("piece") * capacity).alias("start"),
                         F.least(F.col("whole") - F.col("piece") * capacity, F.lit(capacity)).alias("length"),
                         F.when(F.col("has_source"), F.col("source").cast("string")).alias("source"),
                         F.when(F.col("has_cluster"), F.col("cluster").cast("string")).alias("cluster")), "packing")
    batches = max(1, -(-rows.count() // batch_rows))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", key, "piece"], ascending=[False, True, True], ignore_index=True)
        part["bin_id"] = part["batch"].iat[0] * (1 << 32) + pd.Series(
            pack(part["length"].tolist(), part["source"].tolist(), part["cluster"].tolist(), capacity))
        part["place"] = part.groupby("bin_id").cumcount()
        part["offset"] = part.groupby("bin_id")["length"].cumsum() - part["length"]
        return part[[key, "piece", "start", "length", "bin_id", "place", "offset"]]

    kind = rows.schema[key].dataType.simpleString()
    return (rows.withColumn("batch", F.pmod(F.xxhash64(key, "piece"), F.lit(batches)))
            .groupBy("batch").applyInPandas(run, f"`{key}` {kind}, piece long, start long, length long, bin_id long, "
                                                 "place long, offset long"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack a documents table by its number of words; equal texts are one duplicate cluster."""
    return pack_documents(docs, size=F.regexp_count("text", F.lit(r"\S+")), source=F.col("source"),
                          cluster=F.xxhash64("text"))


def document_packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents into sequences of 2,048 words."""
    return pack_texts(read_input(spark, data_dir, "documents"))
