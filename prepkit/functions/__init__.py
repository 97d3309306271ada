"""Column expressions shared by every operator. All are built-in Spark expressions."""

from prepkit.functions.exprs import (
    NULL_TOKENS,
    dtype_name,
    finite,
    is_missing,
    kind_of,
    long_table,
    nan_to_null,
    numeric_columns,
    present,
    round_half_even,
    string_columns,
)

__all__ = [
    "NULL_TOKENS",
    "dtype_name",
    "finite",
    "is_missing",
    "kind_of",
    "long_table",
    "nan_to_null",
    "numeric_columns",
    "present",
    "round_half_even",
    "string_columns",
]
