"""Interquartile-range fences, outlier counts and clipping.

Fences are ``q1 - k * iqr`` and ``q3 + k * iqr`` over the values that are present and
not NaN (infinities stay), with exact interpolated quartiles. A value on a fence is not
an outlier; with ``iqr = 0`` every value other than the quartile is one.

Counting works on the value-frequency table ``(column, value, n)``: it is built once,
the quartiles are read from it with a weighted ``percentile``, and the counts come from
joining it with the per-column fences. Spark reuses the one shuffle for both uses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.exprs import as_double, col, present, round_half_even, small_table
from prepkit.operators.stats import exact_quantiles, value_counts_long, with_quantiles


def _column_list(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return small_table(df.sparkSession, [(n, i) for i, n in enumerate(names)],
                                           "column string, _i int")


def fences_from_counts(counts: DataFrame, group: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """``group..., column, n_values, q1, q3, iqr, lower, upper`` from a value-count table."""
    out = exact_quantiles(counts, (0.25, 0.75), group).withColumnRenamed("q", "_q")
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return (out.select(*[col(g) for g in group], "column", "n_values", q1.alias("q1"),
                       q3.alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("lower", F.col("q1") - F.lit(k) * F.col("iqr"))
            .withColumn("upper", F.col("q3") + F.lit(k) * F.col("iqr")))


def iqr_bounds(df: DataFrame, names: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column, q1, q3, iqr, lower, upper`` (unrounded); an all-null column gives nulls."""
    names = present(df, names)
    fences = fences_from_counts(value_counts_long(df, names), k=k)
    return (_column_list(df, names).join(fences, "column", "left")
            .repartition(1).sortWithinPartitions("_i")
            .select("column", "q1", "q3", "iqr", "lower", "upper"))


def outlier_counts_from_counts(counts: DataFrame, group: Sequence[str] = (),
                               k: float = 1.5) -> DataFrame:
    """``group..., column, n_values, n_outliers``: value counts strictly outside the fences
    of their own ``(group, column)``."""
    keys = [*[col(g) for g in group], F.col("column")]
    r = with_quantiles(counts, (0.25, 0.75), group)
    iqr = F.col("_q1") - F.col("_q0")
    lower, upper = F.col("_q0") - F.lit(k) * iqr, F.col("_q1") + F.lit(k) * iqr
    outside = (F.col("value") < lower) | (F.col("value") > upper)
    return r.groupBy(*keys).agg(
        F.max("_total").cast("bigint").alias("n_values"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("n_outliers"))


def iqr_outlier_counts(df: DataFrame, names: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column, n_outliers`` per column; null and NaN never count, an all-null column gives 0."""
    names = present(df, names)
    out = outlier_counts_from_counts(value_counts_long(df, names), k=k)
    return (_column_list(df, names).join(out, "column", "left")
            .repartition(1).sortWithinPartitions("_i")
            .select("column", F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers")))


def collect_fences(df: DataFrame, names: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """``{column: (lower, upper)}`` on the driver: one small row per column."""
    return {r["column"]: (r["lower"], r["upper"]) for r in iqr_bounds(df, names, k).collect()}


def collect_quartiles(df: DataFrame, names: Sequence[str], k: float = 1.5) -> dict[str, dict[str, float]]:
    """``{column: {q1, median, q3, iqr, lower, upper}}`` from one pass; columns without values are absent."""
    names = present(df, names)
    found = exact_quantiles(value_counts_long(df, names), (0.25, 0.5, 0.75)) if names else None
    out = {}
    for r in found.collect() if found is not None else ():
        q1, median, q3 = r["q"]
        iqr = q3 - q1
        out[r["column"]] = {"q1": q1, "median": median, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
    return out


def outliers_beyond(df: DataFrame, fences: Mapping[str, tuple]) -> DataFrame:
    """``column, n_outliers`` for known fences ``{column: (lower, upper)}``, in one pass over the rows."""
    counts = df.agg(*[F.count_if(outlier_flag(df, n, *f)).alias(f"_{i}") for i, (n, f) in enumerate(fences.items())])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"_{i}").alias("n_outliers"))
                                            for i, n in enumerate(fences)])))


def outlier_flag(df: DataFrame, name: str, lower, upper):
    """True when the value lies strictly outside the fences; false for null and NaN."""
    v = as_double(df, name)
    if lower is None or upper is None:
        return F.lit(False)
    return F.coalesce((v < F.lit(float(lower))) | (v > F.lit(float(upper))), F.lit(False))


def iqr_outlier_summary(df: DataFrame, names: Sequence[str], k: float = 1.5,
                        fences: Mapping[str, tuple] | None = None) -> DataFrame:
    """``n_outliers, n_rows_with_outlier, max_outliers, n_numeric_columns`` in one row pass.

    Fences are fitted on ``df`` unless given."""
    names = present(df, names)
    if fences is None:
        fences = collect_fences(df, names, k) if names else {}
    flags = [outlier_flag(df, n, *fences.get(n, (None, None))).cast("int").alias(f"o{i}")
             for i, n in enumerate(names)]
    if not flags:
        return small_table(df.sparkSession, 
            [(0, 0, 0, 0)], "n_outliers bigint, n_rows_with_outlier bigint, max_outliers bigint, "
                            "n_numeric_columns int")
    per_col = [F.coalesce(F.sum(f"o{i}"), F.lit(0)).alias(f"s{i}") for i in range(len(names))]
    any_flag = F.greatest(*[F.col(f"o{i}") for i in range(len(names))]) if len(names) > 1 \
        else F.col("o0")
    wide = df.select(*flags).agg(*per_col, F.count_if(any_flag > 0).alias("rows"))
    cols = [F.col(f"s{i}") for i in range(len(names))]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return wide.select(total.cast("bigint").alias("n_outliers"),
                       F.col("rows").cast("bigint").alias("n_rows_with_outlier"),
                       (F.greatest(*cols) if len(cols) > 1 else cols[0]).cast("bigint")
                       .alias("max_outliers"),
                       F.lit(len(names)).cast("int").alias("n_numeric_columns"))


def clip_expr(v, lower: float | None, upper: float | None):
    """Clamp to the fences; null stays null (``least``/``greatest`` would not keep it)."""
    if lower is None or upper is None:
        return v
    lo, hi = F.lit(float(lower)), F.lit(float(upper))
    return F.when(v < lo, lo).when(v > hi, hi).otherwise(v)


def iqr_clip(df: DataFrame, name: str = "danceability", k: float = 1.5,
             fences: tuple | None = None, replace: bool = False) -> DataFrame:
    """Adds ``<name>_clipped`` (or overwrites ``name``) clamped to the IQR fences.

    Fences are fitted on ``df`` unless given, e.g. fitted on another table.
    """
    lower, upper = fences if fences is not None else collect_fences(df, [name], k)[name]
    clipped = clip_expr(as_double(df, name), lower, upper)
    return df.withColumn(name if replace else f"{name}_clipped", clipped)


def iqr_clip_report(df: DataFrame, name: str = "danceability", k: float = 1.5,
                    digits: int = 4, quartiles: Mapping[str, float] | None = None) -> DataFrame:
    """Fences, outlier count and range before and after clipping, rounded for reading.

    ``quartiles`` are fitted on ``df`` unless given, as :func:`collect_quartiles` gives them."""
    b = quartiles if quartiles is not None else iqr_bounds(df, [name], k).collect()[0]
    v = as_double(df, name)
    c = clip_expr(v, b["lower"], b["upper"])
    outside = outlier_flag(df, name, b["lower"], b["upper"])

    def r(x):
        return round_half_even(x, digits)

    def lit(x):
        return F.lit(x).cast("double")

    return df.agg(
        F.lit(name).alias("column"), r(lit(b["q1"])).alias("q1"), r(lit(b["q3"])).alias("q3"),
        r(lit(b["iqr"])).alias("iqr"), r(lit(b["lower"])).alias("lower_bound"),
        r(lit(b["upper"])).alias("upper_bound"), F.count_if(outside).alias("n_outliers"),
        r(F.min(v)).alias("min_before"), r(F.max(v)).alias("max_before"),
        r(F.min(c)).alias("min_after"), r(F.max(c)).alias("max_after"))


def clip_column(df: DataFrame, name: str = "danceability", keep: Sequence[str] = ("export_id", "row_no"),
                k: float = 1.5) -> DataFrame:
    """``keep..., name, <name>_clipped``: every row with its value and clamped value."""
    return iqr_clip(df, name, k).select(*[col(c) for c in keep], col(name).cast("double").alias(name),
                                        F.col(f"{name}_clipped"))
