"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name_col: str = "measure", value_col: str = "value") -> DataFrame:
    """One row per (ids, column) with the column's name and value; nulls stay as rows."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def unpivot_families(df: DataFrame, ids: Sequence[str | Column],
                     families: Sequence[Mapping[str, Column | str | None]]) -> DataFrame:
    """Turn column families into one row per family with several measures.

    ``families`` lists, per output row, a mapping from output column to a source
    column name, a literal Column, or None (a typed null of the first family's
    type for that field is not inferred, so pass an explicit cast instead).
    Every family must produce the same fields in the same order.

    This is one ``inline(array(struct, ...))`` generator per input row: no
    join and no shuffle, unlike melting each measure and re-joining them.
    """
    structs = []
    for family in families:
        fields = []
        for out_name, source in family.items():
            if source is None:
                raise ValueError(f"field {out_name!r}: pass a typed null Column, not None")
            expr = F.col(source) if isinstance(source, str) else source
            fields.append(expr.alias(out_name))
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))
