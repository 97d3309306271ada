"""Missing-value analysis and the four handling strategies.

A cell is missing when null, or NaN in a floating column. Fill values are computed in
one aggregation and kept on the driver (one number per column), then applied with
``coalesce`` in a single projection, so filling never shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import (
    as_double,
    col,
    is_missing,
    present,
    round_half_even,
    small_table,
)
from prepkit.operators.profile import missing_by_column
from prepkit.operators.stats import exact_quantiles, value_counts_long

STRATEGIES = ("mean", "median")


def _any_missing(df: DataFrame):
    flags = [is_missing(df, c) for c in df.columns]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no null or NaN in any column; repeats stay."""
    return df.filter(~_any_missing(df))


def row_drop_report(df: DataFrame, max_loss: float = 0.05, digits: int = 4) -> DataFrame:
    """``applicable, rows_before, rows_after, rows_dropped, pct_dropped, reason``.

    Dropping is applicable when it loses strictly less than ``max_loss`` of the rows.
    """
    agg = df.agg(F.count(F.lit(1)).alias("rows_before"),
                 F.count_if(~_any_missing(df)).alias("rows_after"))
    dropped = F.col("rows_before") - F.col("rows_after")
    pct = round_half_even(F.try_divide(dropped * F.lit(100.0), F.col("rows_before")), digits)
    ok = dropped < F.col("rows_before") * F.lit(float(max_loss))
    reason = F.when(ok, F.format_string("dropping %d incomplete rows loses %.4f%% of the table, "
                                        "under the %.1f%% limit", dropped, pct,
                                        F.lit(max_loss * 100)))\
        .otherwise(F.format_string("dropping %d incomplete rows would lose %s%% of the table, "
                                   "not under the %.1f%% limit", dropped,
                                   F.coalesce(pct.cast("string"), F.lit("all")),
                                   F.lit(max_loss * 100)))
    return agg.select(ok.alias("applicable"), "rows_before", "rows_after",
                      dropped.alias("rows_dropped"), pct.alias("pct_dropped"),
                      reason.alias("reason"))


def column_drop_report(df: DataFrame, threshold_pct: float = 30.0, digits: int = 4) -> DataFrame:
    """``column, missing, pct, drop, applicable, reason`` for every column that has nulls.

    A column drops when its rounded percentage is strictly above the threshold.
    """
    miss = missing_by_column(df, digits, only_missing=True)
    drop = F.col("pct") > F.lit(float(threshold_pct))
    # The report has one row per column, so a single window over it is small.
    applicable = F.max(drop.cast("int")).over(Window.partitionBy()) > 0
    reason = F.when(drop, F.format_string("%.4f%% missing, above %.1f%%: drop", F.col("pct"),
                                          F.lit(threshold_pct)))\
        .otherwise(F.format_string("%.4f%% missing, not above %.1f%%: keep", F.col("pct"),
                                   F.lit(threshold_pct)))
    return miss.select("column", "missing", "pct", drop.alias("drop"),
                       applicable.alias("applicable"), reason.alias("reason"))


def sparse_columns(df: DataFrame, threshold_pct: float = 30.0, digits: int = 4) -> list[str]:
    """Names of the columns whose rounded missing percentage is above the threshold."""
    rows = missing_by_column(df, digits, only_missing=True).collect()
    return [r["column"] for r in rows if r["pct"] is not None and r["pct"] > threshold_pct]


def drop_sparse_columns(df: DataFrame, threshold_pct: float = 30.0) -> DataFrame:
    """The table without the columns more than ``threshold_pct`` missing."""
    return df.drop(*sparse_columns(df, threshold_pct))


def fill_values(df: DataFrame, names: Sequence[str], strategy: str = "mean",
                digits: int = 4) -> dict[str, float | None]:
    """``{column: fill}``: the mean or interpolated median as double, rounded half to even.

    Infinite values take part; an all-null column gives None.
    """
    names = present(df, names)
    if not names:
        return {}
    if strategy == "mean":
        row = df.agg(*[round_half_even(F.avg(as_double(df, n)), digits).alias(f"f{i}")
                       for i, n in enumerate(names)]).collect()[0]
        return {n: row[f"f{i}"] for i, n in enumerate(names)}
    if strategy == "median":
        med = exact_quantiles(value_counts_long(df, names), (0.5,)).select(
            "column", round_half_even(F.col("q")[0], digits).alias("f"))
        got = {r["column"]: r["f"] for r in med.collect()}
        return {n: got.get(n) for n in names}
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def impute(df: DataFrame, names: Sequence[str], strategy: str = "mean",
           keep: Sequence[str] = ("export_id", "row_no"), digits: int = 4) -> DataFrame:
    """``keep...`` and each listed column as double with null and NaN replaced by its fill."""
    fills = fill_values(df, names, strategy, digits)
    out = [col(k) for k in keep]
    for n, f in fills.items():
        v = as_double(df, n)
        out.append((F.coalesce(v, F.lit(f)) if f is not None else v).alias(n))
    return df.select(*out)


def _fills_frame(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    return small_table(df.sparkSession, list(fills.items()), "column string, fill double")


def imputation_report(df: DataFrame, names: Sequence[str],
                      strategies: Sequence[str] = STRATEGIES, digits: int = 4) -> DataFrame:
    """``strategy, column, n_filled, fill_value, applicable, reason`` per strategy and
    column that has nulls. Columns outside ``names`` are reported as not applicable."""
    miss = missing_by_column(df, digits, only_missing=True).select("column", "missing")
    parts = []
    for s in strategies:
        fills = _fills_frame(df, fill_values(df, names, s, digits))
        listed = F.col("fill_column").isNotNull()
        part = (miss.join(fills.withColumnRenamed("column", "fill_column"),
                          miss["column"] == F.col("fill_column"), "left")
                .select(F.lit(s).alias("strategy"), "column",
                        F.col("missing").alias("n_filled"),
                        F.when(listed, F.col("fill")).alias("fill_value"),
                        listed.alias("applicable"),
                        F.when(listed, F.format_string("fill %d cells with the %s", F.col("missing"),
                                                       F.lit(s)))
                        .otherwise(F.lit("not a numeric feature; fill with the most frequent "
                                         "value or drop instead")).alias("reason")))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_analysis(df: DataFrame, names: Sequence[str], threshold_pct: float = 30.0,
                           digits: int = 4, medians: dict[str, float | None] | None = None) -> DataFrame:
    """``column, missing, pct, drop, mean_fill, median_fill`` per column that has nulls.

    The medians are computed unless given, rounded as they are to be reported."""
    names = present(df, names)
    miss = missing_by_column(df, digits, only_missing=True)
    means = fill_values(df, names, "mean", digits)
    medians = fill_values(df, names, "median", digits) if medians is None else medians
    fills = small_table(df.sparkSession, 
        [(n, means.get(n), medians.get(n)) for n in names],
        "column string, mean_fill double, median_fill double")
    return (miss.join(fills, "column", "left").coalesce(1).sortWithinPartitions("position")
            .select("column", "missing", "pct",
                    (F.col("pct") > F.lit(float(threshold_pct))).alias("drop"),
                    "mean_fill", "median_fill"))


__all__ = [
    "column_drop_report", "drop_null_rows", "drop_sparse_columns", "fill_values", "impute",
    "imputation_report", "missing_value_analysis", "row_drop_report", "sparse_columns",
]
