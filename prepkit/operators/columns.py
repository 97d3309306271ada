"""Column-level helpers: header trimming, selection by name or type, numeric coercion,
constant fills, text rendering and a many-to-one lookup with a default.

All are single projections or filters; none shuffles except :func:`lookup_default`,
whose lookup table is joined by key (broadcast by adaptive execution when small).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.exprs import (
    as_double,
    col,
    is_missing,
    kind_of,
    numeric_columns,
    present,
    round_half_even,
    small_table,
    string_columns,
)
from prepkit.sources.export_files import to_double


def strip_headers(df: DataFrame) -> DataFrame:
    """Column names with leading and trailing white space removed."""
    return df.toDF(*[c.strip() for c in df.columns])


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The listed columns that exist, in list order, compared case-sensitively."""
    return df.select(*[col(c) for c in present(df, wanted)])


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """``numeric`` keeps integer, floating and decimal columns (not booleans); ``text``
    keeps string columns."""
    if kind == "numeric":
        return df.select(*[col(c) for c in numeric_columns(df)])
    if kind == "text":
        return df.select(*[col(c) for c in string_columns(df)])
    raise ValueError("kind must be 'numeric' or 'text'")


def coerce_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Listed columns as double: text must be a decimal, exponent or infinity form
    (``1d``, ``0x10``, ``1,000`` and ``True`` become null); booleans count 0/1; NaN
    becomes null; numeric columns keep their values."""
    out = {}
    for n in present(df, names):
        k = kind_of(df.schema[n].dataType)
        out[n] = to_double(col(n)) if k == "string" else as_double(df, n)
    return df.withColumns(out)


def finite_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``column, value``: every present, finite value of the listed columns."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"),
                                                  as_double(df, n).alias("value"))
                                         for n in present(df, names)])))
    return long.filter(F.abs(F.col("value")) < F.lit(float("inf")))


def stringify(c: Column, is_boolean: bool = False) -> Column:
    """Text of a value; booleans read ``True``/``False``."""
    if is_boolean:
        return F.when(c.isNull(), None).when(c, "True").otherwise("False")
    return c.cast("string")


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replaces nulls (and NaN) per column with a constant; booleans filled with text are
    rendered as ``True``/``False`` first."""
    out = {}
    for n, v in values.items():
        if n not in df.columns:
            continue
        k = kind_of(df.schema[n].dataType)
        if isinstance(v, str) and k != "string":
            base = stringify(col(n), k == "boolean")
        else:
            base = F.when(~is_missing(df, n), col(n))
        out[n] = F.coalesce(base, F.lit(v))
    return df.withColumns(out)


def round_values(df: DataFrame, names: Sequence[str], digits: int) -> DataFrame:
    """Listed columns rounded half to even at ``digits`` decimals."""
    return df.withColumns({n: round_half_even(as_double(df, n), digits) for n in present(df, names)})


def rounded(values: Mapping[str, float], spark: SparkSession, digits: int = 4) -> dict[str, float]:
    """A few figures rounded as :func:`round_values` rounds columns."""
    if not values:
        return {}
    row = small_table(spark, [tuple(values.values())], ", ".join(f"v{i} double" for i in range(len(values))))
    return dict(zip(values, round_values(row, row.columns, digits).first(), strict=True))


def lookup_default(df: DataFrame, mapping: DataFrame, on: str, value: str, default,
                   out: str | None = None) -> DataFrame:
    """Adds ``out`` (default ``value``): the mapped value of ``df[on]``. An unmatched or
    null key, or a null mapped value, gets ``default``; the row count never changes
    (the mapping must be unique per key)."""
    m = mapping.select(col(on).alias("_lk"), col(value).alias("_lv"))
    j = df.join(m, col(on) == F.col("_lk"), "left")
    return j.withColumn(out or value, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")
