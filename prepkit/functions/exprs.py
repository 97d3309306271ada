"""Missing-value tests, rounding and schema helpers.

Conventions used throughout the library:

* A cell is *missing* when it is null, or NaN in a floating column. NaN is turned
  into null on entry to every statistic, so Spark's "NaN sorts above every number"
  never leaks into a minimum, maximum or quantile.
* A value is *finite* when it is present and not +-infinity.
* Rounding is half to even on the scaled value: ``rint(x * 10^d) / 10^d``. Spark's
  ``round`` (half up) and ``bround`` (decimal half even) both differ from it on
  binary fractions such as 0.125 or 8.345.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing, whether quoted or not (the usual CSV reader defaults).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def col(name: str) -> Column:
    """A column by exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def dtype_name(dt: T.DataType) -> str:
    """Spark's SQL type name: bigint, double, string, boolean, timestamp, ..."""
    return dt.simpleString()


def kind_of(dt: T.DataType) -> str:
    """Coarse family of a type: integral, floating, decimal, string, boolean, temporal, other."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integral"
    if isinstance(dt, _FLOATING):
        return "floating"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "temporal"
    return "other"


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, floating and decimal columns in table order (booleans excluded)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def present(df: DataFrame, wanted: Iterable[str]) -> list[str]:
    """The wanted columns that exist, in the order asked, compared case-sensitively."""
    names = set(df.columns)
    return [c for c in wanted if c in names]


def _type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column; never null itself."""
    c = col(name)
    if isinstance(_type_of(df, name), _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; -0.0 becomes 0.0 so the two compare and group as one value."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c + F.lit(0.0))


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN as null (integers are widened exactly up to 2^53)."""
    c = col(name)
    if isinstance(_type_of(df, name), T.BooleanType):
        c = c.cast("int")
    return nan_to_null(c.cast("double"))


def finite(c: Column) -> Column:
    """Present and neither NaN nor +-infinity (null when c is null)."""
    return F.abs(c) < F.lit(float("inf"))


def round_half_even(c: Column, digits: int) -> Column:
    """Half-to-even rounding of the scaled value, as frame rounding does; -0.0 is cleared."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_day(ts: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of a timestamp's month in UTC."""
    return F.trunc(utc_day(ts), "month")


def null_if_nan(c: Column) -> Column:
    """Undefined floating results (NaN) are reported as null."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def long_table(rows: Sequence[dict[str, Column]]) -> Column:
    """An ``inline`` generator turning one wide row into one output row per entry.

    Each entry maps output column names to expressions over the wide row; every entry
    must give the same names and types.
    """
    return F.inline(F.array(*[F.struct(*[e.alias(k) for k, e in r.items()]) for r in rows]))


def unpivot_values(df: DataFrame, names: Sequence[str], value: str = "value",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``keep..., column, value`` of numeric columns as double, NaN as null."""
    kept = [col(k) for k in keep]
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), as_double(df, n).alias(value))
                      for n in names])
    return df.select(*kept, F.inline(pairs))


def small_table(spark, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A DataFrame of a few driver-side rows (column lists, grids, fitted figures) built
    from literals in the JVM, so reading it needs no Python worker. ``schema`` is
    ``"name type, name type, ..."`` with simple types."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t.strip()).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t.strip()).alias(n) for v, (n, t) in zip(r, fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
