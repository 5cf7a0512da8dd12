"""Similar names by shared runs of letters, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def normal_name(name: str | Column) -> Column:
    """A name as it is compared: in lower case, without outer spaces."""
    return F.trim(F.lower(name))


def _grams(names: DataFrame) -> DataFrame:
    """(name, gram): the distinct three-character sequences of each distinct name."""
    starts = F.when(F.length("name") >= GRAM, F.sequence(F.lit(1), F.length("name") - (GRAM - 1))).otherwise(F.array().cast("array<int>"))
    return names.select("name").distinct().select(
        "name", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring("name", i, F.lit(GRAM))))).alias("gram"))


def _pairs(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(name, other, similarity) of similar names, with the further columns of ``right``.

    Similarity is the number of shared three-character sequences divided by the number in either. Names must
    be normalised. Sequences are ordered from rare to frequent. Two names of that similarity must share one among the
    first few of each, so only those are joined on, and frequent sequences hardly ever are. Two names may meet
    at several sequences; the first of these alone gives the pair, so no pairs are gathered to drop repeats.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    sides = [_grams(side) for side in (left, right)]
    frequency = sides[0].unionByName(sides[1]).groupBy("gram").agg(F.count("*").alias("n"))
    found = []
    for side, grams, name in zip((left, right), sides, ("name", "other")):
        sets = (grams.join(frequency, "gram").groupBy(F.col("name").alias(name))
                .agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("_sorted"))
                .select(name, F.transform("_sorted", lambda g: g["gram"]).alias(f"_{name}")))
        size = F.size(f"_{name}")
        first = F.slice(f"_{name}", 1, (size - F.ceil(size * (least - 1e-9)) + 1).cast("int"))
        if len(side.columns) > 1:
            sets = sets.join(side.withColumnRenamed("name", name), name)
        found.append(sets.withColumn(f"_first_{name}", first).withColumn("gram", F.explode(f"_first_{name}")))
    met = F.array_intersect("_first_name", "_first_other")[0] == F.col("gram")
    both = F.size(F.array_intersect("_name", "_other"))
    similarity = both / (F.size("_name") + F.size("_other") - both)
    further = [c for c in right.columns if c != "name"]
    return (found[0].join(found[1], "gram").where(met).select("name", "other", *further, similarity.alias("similarity"))
            .where(F.col("similarity") >= least))


def similar_names(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(name, other, similarity): every pair of a ``name`` of each side that is at least ``least`` similar.

    Similarity is the number of shared three-character sequences divided by the number in either. Names must
    be normalised.
    """
    return _pairs(left.select("name"), right.select("name"), least)


def most_similar_names(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """(name, place, similarity): for each ``name`` of ``left`` the most similar one of ``right``, if at least
    ``least`` similar. ``right`` has a number ``place`` for each distinct name; the smallest wins a tie.

    Pairs are folded as they are found, into one number for each name and similarity, and never sorted.
    """
    best = (_pairs(left.select("name"), right.select("name", "place"), least)
            .groupBy("name", "similarity").agg(F.min("place").alias("place")))
    return (best.groupBy("name").agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "place", "similarity")).alias("best"))
            .select("name", "best.place", "best.similarity"))
