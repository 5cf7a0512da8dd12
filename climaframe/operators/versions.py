"""Latest-version selection for release-versioned panels.

A panel row is one version of an entity-year; later releases restate or revise
it.  The current panel keeps, per key, the distinct rows carrying the latest
release timestamp.  Ties at the latest timestamp are all kept.

The selection is a merge that is associative, commutative and idempotent:
``latest(A | B) == latest(latest(A) | latest(B))``.  Stores built on it can
therefore apply release batches in any split or order, re-apply a batch, or
merge partial results at read time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str] = ("iso_code", "year"),
                    version_col: str = "released_at") -> DataFrame:
    """Distinct rows of ``df`` whose ``version_col`` is the latest for their key.

    Rows with a null key column are left out.  Plan shape:

    1. The newest version per key is a grouped ``max``, partially aggregated
       before its shuffle and scanning only the key and version columns.
    2. Rows meet it in an equi-join on the key, which drops older versions.
       AQE broadcasts that side only when its measured size allows.
    3. ``distinct()`` comes last.  The join has already dealt the rows out by key,
       so whole rows are shuffled once, by the join or by the distinct.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    rows = df.where(not_null)
    newest = rows.groupBy(*keys).agg(F.max(version_col).alias("_newest"))
    return (rows.join(newest, on=list(keys), how="inner").where(F.col(version_col) == F.col("_newest"))
            .select(*df.columns).distinct())
