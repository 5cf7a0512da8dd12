"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from climaframe.functions.columns import (
    cut,
    literal_table,
    nan_as_null,
    nan_to_null_all,
    sparse_json,
    typed_null,
)

__all__ = ["cut", "literal_table", "nan_as_null", "nan_to_null_all", "sparse_json", "typed_null"]
