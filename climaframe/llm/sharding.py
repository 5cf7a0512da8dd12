"""Sharding: cut an ordered corpus into shards whose largest is as small as possible."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from climaframe.llm.common import stage
from climaframe.sources.panels import read_input

GROUPS = 1 << 16  # atomic groups that the plan tells apart
ROW_OVERHEAD = 16  # bytes that a row takes besides its text
ROWS_PER_CELL = 20_000


def shard_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, for the smallest feasible capacity.

    Binary-searches the capacity; a capacity is feasible when filling shards greedily, in
    order, needs at most ``shards`` of them. Groups are never split. A group that outweighs
    a fair share gets a shard of its own, and the stretches before and after it are cut in
    the same way into the remaining shards, so that it does not set the size of the others.
    """
    total = list(accumulate(sizes, initial=0))

    def fill(start: int, end: int, capacity: int, most: int) -> list[int]:
        cuts, at = [], start
        while total[end] - total[at] > capacity and len(cuts) < most:
            at = bisect_right(total, total[at] + capacity, at, end + 1) - 1
            cuts.append(at)
        return cuts

    def smallest(stretches: list[tuple[int, int]], most: int) -> int:
        """The smallest capacity at which all stretches together need at most ``most`` shards."""
        low, high = max(max(sizes[a:b]) for a, b in stretches), sum(total[b] - total[a] for a, b in stretches)
        while low < high:
            middle = (low + high) // 2
            if sum(len(fill(a, b, middle, most)) + 1 for a, b in stretches) <= most:
                high = middle
            else:
                low = middle + 1
        return high

    alone: list[int] = []
    stretches = [(0, len(sizes))] if total[-1] else []
    while stretches:
        left = shards - len(alone)
        capacity = smallest(stretches, left)
        start, end = max(stretches, key=lambda s: max(sizes[s[0]:s[1]]))
        heaviest = max(range(start, end), key=sizes.__getitem__)
        if capacity > sizes[heaviest] or capacity * left < sum(total[b] - total[a] for a, b in stretches) + left:
            break
        alone.append(heaviest)
        stretches.remove((start, end))
        stretches += [(a, b) for a, b in ((start, heaviest), (heaviest + 1, end)) if total[b] > total[a]]

    needed = [len(fill(a, b, capacity, shards)) + 1 for a, b in stretches]
    for _ in range(shards - len(alone) - sum(needed) if stretches else 0):
        fullest = max(range(len(needed)), key=lambda i: (total[stretches[i][1]] - total[stretches[i][0]]) / needed[i])
        needed[fullest] += 1
    cuts = sorted([*alone, *(a for a, _ in stretches)])[1:]
    for (a, b), most in zip(stretches, needed):
        cuts += fill(a, b, smallest([(a, b)], most), most - 1)
    return sorted(cuts)


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  groups: int = GROUPS, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes; equal texts stay together.

    Rows are ordered by a hash of their text cut to ``groups`` values. Texts with one value
    form an atomic group, so equal texts never part; the group sizes, at most ``groups``
    numbers whatever the input, are all that the planning sees. Slots are numbered within
    cells of some ``rows_per_cell`` rows, dealt by a hash of the key, and offset by the
    cells before, so neither a shard nor a large group of copies is sorted in one task.

    Returns ``key``, size (UTF-8 bytes of the text plus ``ROW_OVERHEAD``), text_crc32,
    shard (from 0) and slot (from 0 without gaps in each shard). A null text counts as
    empty. One group may outweigh a fair share; its shard then holds that group alone, and the
    other shards share the rest evenly. Other columns of ``docs`` are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stage(docs.select(
        F.col(key), (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(content), F.lit(groups)).cast("int").alias("group")), "shard-rows")

    summary = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes, count = [0] * groups, 0
    for row in summary:
        sizes[row["group"]] = row["size"]
        count += row["n"]
    cuts = shard_cuts(sizes, shards)

    shard = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col("group"))) if cuts else F.lit(0)
    cells = max(16, -(-count // (shards * rows_per_cell)))
    placed = (rows.withColumn("shard", shard.cast("int"))
              .withColumn("cell", F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
               .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "cell").orderBy(key, "text_crc32", "size")
    return (placed.withColumn("rank", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "cell"])
            .select(key, "size", "text_crc32", "shard", (F.col("offset") + F.col("rank")).cast("long").alias("slot")))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents in 40 shards of nearly equal bytes."""
    placed = assign_shards(read_input(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
