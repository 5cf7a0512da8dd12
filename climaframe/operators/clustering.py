"""Groups of points around their means (k-means), settled exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETTLED = 1e-9  # how much nearer another group's centre may be than a point's own


def _distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance to the nearest centre and its number; of equally near ones, the first."""
    return F.array_min(F.array(*[F.struct(_distance(F.col("features"), F.lit(centre)).alias("distance"),
                                          F.lit(n).alias("group")) for n, centre in enumerate(centres)]))


def _spread(points: DataFrame, k: int) -> list[list[float]]:
    """Up to k different points, each the farthest from those before it."""
    centres = [row[0] for row in points.agg(F.min("features")).collect() if row[0] is not None]
    while centres and len(centres) < k:
        farthest = points.agg(F.max(F.struct(_nearest(centres)["distance"].alias("distance"), "features"))).first()[0]
        if farthest["distance"] == 0:
            break
        centres.append(farthest["features"])
    return centres


def group_by_nearness(points: DataFrame, k: int) -> DataFrame:
    """Add ``group`` (0 to k - 1, none empty) and ``distance`` from the group's mean to each point.

    ``features`` holds a point's coordinates: an array of doubles, of one length and without nulls.
    No point is nearer to another group's mean than to its own by more than ``SETTLED``. With fewer than k
    different points, each is a group of its own. Only the k means reach the driver; every pass
    reads the points again, so hand over a stored table. The same points give the same groups.
    """
    centres = _spread(points, k)
    if not centres:
        return points.withColumns({"group": F.lit(0), "distance": F.lit(0.0)})
    while True:
        nearest = _nearest(centres)
        found = points.select("features", nearest.alias("nearest")).groupBy("nearest.group").agg(
            F.array(*[F.avg(F.col("features")[i]) for i in range(len(centres[0]))]).alias("mean"),
            F.max(F.struct("nearest.distance", "features")).alias("farthest")).orderBy("group").collect()
        empty = set(range(len(centres))) - {row["group"] for row in found}
        if empty:  # the point that fits its group least starts a new one
            centres[min(empty)] = max(row["farthest"] for row in found)["features"]
            continue
        means = [row["mean"] for row in found]
        own = _distance(F.col("features"), F.element_at(F.lit(means), nearest["group"] + 1))
        if points.agg(F.max(own - _nearest(means)["distance"])).first()[0] <= SETTLED:
            return points.withColumns({"group": nearest["group"], "distance": own})
        centres = means
