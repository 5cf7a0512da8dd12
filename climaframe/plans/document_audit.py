"""Comparing two collections of country documents part by part.

Every part of a document has a digest that ignores the order of array elements. Documents are
dealt into groups by _id, and the digests of a group are folded into one. Only groups whose
digests differ are opened, and only documents that differ are taken apart into their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaframe.session import scratch_path
from climaframe.sources.files import stage_tables

PARTS = ("nome", "regiao", "emissoes", "energia", "pib")
ARRAYS = PARTS[2:]
GROUPS = 1 << 16


def _digests(docs: DataFrame, groups: int) -> DataFrame:
    """(_id, group, one digest for each part). Texts are hashed, since the hash of a struct skips its nulls."""
    parts = [F.xxhash64(F.to_json(F.struct(F.array_sort(p) if p in ARRAYS else F.col(p)))).alias(p) for p in PARTS]
    return docs.select("_id", F.pmod(F.xxhash64("_id"), F.lit(groups)).alias("group"), *parts)


def _values(docs: DataFrame, part: str) -> DataFrame:
    """(_id, value) for each value that documents hold in one part."""
    value: Column = F.explode(part) if part in ARRAYS else F.col(part)
    rows = docs.select("_id", value.alias("value"))
    return rows if part in ARRAYS else rows.where(F.col("value").isNotNull())


def _side_by_side(stored: DataFrame, warehouse: DataFrame, keys: list[str], fold: Column) -> DataFrame:
    """``fold`` of the rows of each side, as ``a`` and ``b``, for each key."""
    sides = stored.withColumn("_side", F.lit(0)).unionByName(warehouse.withColumn("_side", F.lit(1)))
    return sides.groupBy(*keys, "_side").agg(fold.alias("_fold")).groupBy(*keys).agg(
        *[F.max(F.when(F.col("_side") == side, F.col("_fold"))).alias(name) for side, name in enumerate("ab")])


def document_differences(stored: DataFrame, warehouse: DataFrame, groups: int = GROUPS) -> DataFrame:
    """(_id, part, stored_only, warehouse_only) for each part in which documents with one _id differ.

    The counts say how many values only one side holds; a value held three times against once leaves
    two. A document that one side lacks holds no values there. Both frames are read once for each part
    and once more, so hand in stored ones.
    """
    spark = stored.sparkSession
    staged = stage_tables({"stored": _digests(stored, groups), "warehouse": _digests(warehouse, groups)},
                          scratch_path(spark, "document-digests"))
    folded = F.bit_xor(F.xxhash64("_id", *PARTS))
    open_groups = _side_by_side(*staged.values(), ["group"], folded).where(~F.col("a").eqNullSafe(F.col("b"))).select("group")
    opened = [side.join(open_groups, "group", "left_semi") for side in staged.values()]
    differing = stage_tables({"ids": _side_by_side(*opened, ["_id"], folded).where(~F.col("a").eqNullSafe(F.col("b"))).select("_id")},
                             scratch_path(spark, "differing-documents"))["ids"]
    parts = []
    for part in PARTS:
        values = [_values(side.join(differing, "_id", "left_semi"), part).withColumn("_more", F.lit(more))
                  for side, more in ((stored, 1), (warehouse, -1))]
        # One shuffle of the values: how many more of each the stored document has.
        more = values[0].unionByName(values[1]).groupBy("_id", "value").agg(F.sum("_more").alias("_more"))
        parts.append(more.groupBy("_id").agg(F.sum(F.greatest("_more", F.lit(0))).alias("stored_only"),
                                             F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("warehouse_only"))
                     .where("stored_only + warehouse_only > 0")
                     .select("_id", F.lit(part).alias("part"), "stored_only", "warehouse_only"))
    return reduce(DataFrame.unionByName, parts)
