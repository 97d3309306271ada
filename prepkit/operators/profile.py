"""Table profiling: shape, size, duplicates, nulls, distinct values, descriptive
statistics, correlation and category counts.

Each operator is one or two aggregations over the scan; the per-column output is a
long table (one row per column) built with ``inline`` rather than a map column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import (
    col,
    dtype_name,
    finite,
    is_missing,
    kind_of,
    long_table,
    nan_to_null,
    numeric_columns,
    present,
    round_half_even,
    small_table,
    string_columns,
)
from prepkit.operators.stats import describe_long


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def schema_profile(df: DataFrame) -> DataFrame:
    """``position, column, dtype``: the columns in table order, numbered from 1."""
    rows = [(i + 1, f.name, dtype_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return small_table(_spark(df), rows, "position int, column string, dtype string")


def table_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns, total_cells, n_numeric, n_categorical``."""
    width = len(df.columns)
    n_num = len(numeric_columns(df))
    n_cat = len(string_columns(df))
    n = F.count(F.lit(1))
    return df.agg(n.alias("n_rows"),
                  F.lit(width).cast("int").alias("n_columns"),
                  (n * F.lit(width)).alias("total_cells"),
                  F.lit(n_num).cast("int").alias("n_numeric"),
                  F.lit(n_cat).cast("int").alias("n_categorical"))


def size_estimate(df: DataFrame, digits: int = 2) -> DataFrame:
    """``size_kb``: logical size, 8 bytes per numeric or temporal cell, 1 per boolean,
    UTF-8 length per non-null string, divided by 1024."""
    fixed = 0
    text = []
    for f in df.schema.fields:
        k = kind_of(f.dataType)
        if k in ("integral", "floating", "decimal", "temporal"):
            fixed += 8
        elif k == "boolean":
            fixed += 1
        else:
            text.append(F.coalesce(F.octet_length(col(f.name).cast("string")), F.lit(0)))
    per_row = F.lit(fixed).cast("bigint")
    for t in text:
        per_row = per_row + t
    total = F.coalesce(F.sum(per_row), F.lit(0)).cast("double")
    return df.agg(round_half_even(total / F.lit(1024.0), digits).alias("size_kb"))


def duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """``duplicate_rows``: rows that repeat an earlier row in every (or every listed) column.

    Grouping treats nulls as equal and NaNs as equal. Keys spread over all columns, so
    one hot value in a single column does not concentrate the groups.
    """
    cols = list(subset) if subset else df.columns
    groups = df.groupBy(*[col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def _missing_flags(df: DataFrame, names: Sequence[str]) -> list:
    return [is_missing(df, c) for c in names]


def missing_wide(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row: ``_rows`` and ``m_<i>`` null-or-NaN counts per column, by column index."""
    names = list(names) if names is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(m).alias(f"m_{i}") for i, m in enumerate(_missing_flags(df, names))]
    return df.agg(*aggs)


def missing_by_column(df: DataFrame, digits: int = 2, only_missing: bool = False) -> DataFrame:
    """``position, column, dtype, missing, pct``: null (or NaN) count per column.

    ``pct`` is ``100 * missing / rows`` rounded half to even; null for an empty table.
    """
    names = df.columns
    wide = missing_wide(df, names)
    rows = [{
        "position": F.lit(i + 1),
        "column": F.lit(n),
        "dtype": F.lit(dtype_name(df.schema[n].dataType)),
        "missing": F.col(f"m_{i}"),
        "pct": round_half_even(F.try_divide(F.col(f"m_{i}") * F.lit(100.0), F.col("_rows")),
                               digits),
    } for i, n in enumerate(names)]
    out = wide.select(long_table(rows))
    if only_missing:
        out = out.filter(F.col("missing") > 0)
    return out


def missing_totals(df: DataFrame) -> DataFrame:
    """``total_rows, total_missing_cells, rows_with_missing``."""
    flags = [m.cast("int") for m in _missing_flags(df, df.columns)]
    per_row = F.lit(0)
    for f in flags:
        per_row = per_row + f
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("total_missing_cells"),
                  F.count_if(per_row > 0).alias("rows_with_missing"))


def _typed_value(df: DataFrame, name: str):
    """The cell as a struct with one slot per type family; null when the cell is missing.

    Distinct values are compared within their own type, so text compares exactly and
    doubles compare numerically (NaN is missing, -0.0 equals 0.0).
    """
    k = kind_of(df.schema[name].dataType)
    c = col(name)
    slots = {
        "l": F.lit(None).cast("bigint"),
        "d": F.lit(None).cast("double"),
        "s": F.lit(None).cast("string"),
        "b": F.lit(None).cast("boolean"),
        "t": F.lit(None).cast("timestamp"),
    }
    if k == "integral":
        slots["l"] = c.cast("bigint")
    elif k in ("floating", "decimal"):
        slots["d"] = nan_to_null(c.cast("double"))
    elif k == "string":
        slots["s"] = c
    elif k == "boolean":
        slots["b"] = c
    elif k == "temporal":
        slots["t"] = c.cast("timestamp")
    else:
        slots["s"] = c.cast("string")
    return F.when(~is_missing(df, name), F.struct(*[v.alias(s) for s, v in slots.items()]))


def value_frequencies(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``column, v, n``: count of every distinct typed value per column (v null = missing)."""
    names = list(names) if names is not None else df.columns
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), _typed_value(df, n).alias("v"))
                      for n in names])
    return (df.select(F.inline(pairs))
            .groupBy("column", "v").agg(F.count(F.lit(1)).alias("n")))


def distinct_counts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``column, n_unique``: exact distinct values that are not null or NaN."""
    names = list(names) if names is not None else df.columns
    freq = value_frequencies(df, names)
    counts = freq.groupBy("column").agg(F.count(F.col("v")).alias("n_unique"))
    cols = small_table(_spark(df), [(n,) for n in names], "column string")
    return (cols.join(counts, "column", "left")
            .select("column", F.coalesce("n_unique", F.lit(0)).alias("n_unique")))


def describe_numeric(df: DataFrame, names: Sequence[str] | None = None,
                     digits: int = 2) -> DataFrame:
    """``column, count, mean, std, min, p25, p50, p75, max`` for numeric columns.

    Nulls and NaN are skipped; the deviation is the sample one; quartiles interpolate
    at ``p * (count - 1)``. All statistics but ``count`` are rounded half to even.
    """
    names = list(names) if names is not None else numeric_columns(df)
    if not names:
        return small_table(_spark(df), 
            [], "column string, count bigint, mean double, std double, min double, "
                "p25 double, p50 double, p75 double, max double")
    d = describe_long(df, names)
    def r(c):
        return round_half_even(c, digits)

    stats = d.select("column", "count", r(F.col("mean")).alias("mean"),
                     r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
                     r(F.col("q")[0]).alias("p25"), r(F.col("q")[1]).alias("p50"),
                     r(F.col("q")[2]).alias("p75"), r(F.col("max")).alias("max"))
    cols = small_table(_spark(df), [(n, i) for i, n in enumerate(names)], "column string, _i int")
    # Every listed column gets a row, also when it holds no value at all.
    return (cols.join(stats, "column", "left").repartition(1).sortWithinPartitions("_i")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_categorical(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``column, count, n_unique, top, freq`` for text columns.

    A tie for the most frequent value goes to the smallest value in binary UTF-8 order.
    """
    names = list(names) if names is not None else string_columns(df)
    if not names:
        return small_table(_spark(df), 
            [], "column string, count bigint, n_unique bigint, top string, freq bigint")
    freq = value_frequencies(df, names).filter(F.col("v").isNotNull())
    s = F.col("v.s")
    stats = freq.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by(s, F.struct(-F.col("n"), s)).alias("top"),
        F.max("n").alias("freq"))
    cols = small_table(_spark(df), [(n,) for n in names], "column string")
    return cols.join(stats, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"), "top", "freq")


def nonfinite_counts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """``column, n_null, n_nan, n_pos_inf, n_neg_inf, n_finite`` per floating column."""
    if names is None:
        names = [f.name for f in df.schema.fields if kind_of(f.dataType) == "floating"]
    if not names:
        return small_table(_spark(df), 
            [], "column string, n_null bigint, n_nan bigint, n_pos_inf bigint, "
                "n_neg_inf bigint, n_finite bigint")
    inf = F.lit(float("inf"))
    aggs = []
    for i, n in enumerate(names):
        c = col(n).cast("double")
        aggs += [F.count_if(c.isNull()).alias(f"a{i}"), F.count_if(F.isnan(c)).alias(f"b{i}"),
                 F.count_if(c == inf).alias(f"c{i}"), F.count_if(c == -inf).alias(f"d{i}"),
                 F.count_if(finite(c)).alias(f"e{i}")]
    wide = df.agg(*aggs)
    rows = [{"column": F.lit(n), "n_null": F.col(f"a{i}"), "n_nan": F.col(f"b{i}"),
             "n_pos_inf": F.col(f"c{i}"), "n_neg_inf": F.col(f"d{i}"),
             "n_finite": F.col(f"e{i}")} for i, n in enumerate(names)]
    return wide.select(long_table(rows))


def flag_counts(df: DataFrame, name: str = "explicit") -> DataFrame:
    """``label, n``: rows whose flag is true, false or missing (``True/False/Unknown``)."""
    c = col(name)
    label = F.when(c.isNull(), "Unknown").when(c, "True").otherwise("False")
    return df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, name: str = "track_genre", unknown: str = "Unknown") -> DataFrame:
    """``value, n``: frequency of every category, null counted as ``unknown``.

    The map-side partial count collapses even a category holding most rows before the
    shuffle, so skewed categories cost one row per task.
    """
    value = F.coalesce(col(name).cast("string"), F.lit(unknown))
    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def top_categories(df: DataFrame, name: str = "track_genre", k: int = 20,
                   unknown: str = "Unknown") -> DataFrame:
    """``value, n``: the k most frequent categories; ties at the cut go to the smaller value."""
    return (value_counts(df, name, unknown)
            .orderBy(F.desc("n"), F.asc("value")).limit(k))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ("export_id", "row_no")) -> DataFrame:
    """The first n rows in key order (a distributed top-n; no global sort)."""
    return df.orderBy(*[col(c).asc_nulls_last() for c in order_by]).limit(n)


def _co_moments(k: int):
    """Per partition, pairwise-complete co-moments of ``k`` columns with NumPy.

    For every pair ``(i, j)``, over rows where both values are finite: the count, both
    means, both sums of squared deviations and the sum of co-deviations. Batches are
    merged with the parallel formulas (Chan et al.), values centred per batch first.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        n = mx = my = m2x = m2y = cxy = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            ok = np.isfinite(x)
            if not ok.any():
                continue
            m = ok.astype("float64")
            shift = np.where(ok.any(axis=0), np.nanmean(np.where(ok, x, np.nan), axis=0), 0.0)
            xc = np.where(ok, x - shift, 0.0)
            bn = m.T @ m
            sx = xc.T @ m
            sxx = (xc * xc).T @ m
            sxy = xc.T @ xc
            with np.errstate(invalid="ignore", divide="ignore"):
                bmx = shift[:, None] + sx / bn
                bmy = shift[None, :] + sx.T / bn
                bm2x = sxx - sx * sx / bn
                bm2y = sxx.T - sx.T * sx.T / bn
                bc = sxy - sx * sx.T / bn
            if n is None:
                n, mx, my, m2x, m2y, cxy = bn, bmx, bmy, bm2x, bm2y, bc
                continue
            tot = n + bn
            with np.errstate(invalid="ignore", divide="ignore"):
                dx, dy = bmx - mx, bmy - my
                w = np.where(tot > 0, n * bn / tot, 0.0)
                new_mx = np.where(bn > 0, mx + dx * bn / tot, mx)
                new_my = np.where(bn > 0, my + dy * bn / tot, my)
                m2x = np.where(bn > 0, np.where(n > 0, m2x + bm2x + dx * dx * w, bm2x), m2x)
                m2y = np.where(bn > 0, np.where(n > 0, m2y + bm2y + dy * dy * w, bm2y), m2y)
                cxy = np.where(bn > 0, np.where(n > 0, cxy + bc + dx * dy * w, bc), cxy)
            mx = np.where(n > 0, new_mx, bmx)
            my = np.where(n > 0, new_my, bmy)
            n = tot
        if n is None:
            return
        i, j = np.triu_indices(k)
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "n": n[i, j],
                            "mx": mx[i, j], "my": my[i, j], "m2x": m2x[i, j], "m2y": m2y[i, j],
                            "cxy": cxy[i, j]})

    return run


def correlation_matrix(df: DataFrame, names: Sequence[str], digits: int = 2) -> DataFrame:
    """``col_a, col_b, corr``: Pearson correlation over pairwise-complete finite values.

    Each task computes the co-moments of every column pair over its rows with NumPy
    (matrix products, no per-pair expansion of the rows); Spark merges the per-task
    partials per pair with the exact parallel formulas. The matrix is mirrored. A
    constant column, or fewer than two complete rows, gives null, on the diagonal too.
    """
    names = present(df, names)
    spark = _spark(df)
    if not names:
        return small_table(spark, [], "col_a string, col_b string, corr double")
    k = len(names)
    clean = df.select(*[F.when(finite(col(n).cast("double")), col(n).cast("double"))
                        .alias(f"x{i}") for i, n in enumerate(names)])
    partial = clean.mapInPandas(_co_moments(k), "i int, j int, n double, mx double, my double, "
                                                "m2x double, m2y double, cxy double")
    partial = partial.filter(F.col("n") > 0)
    pair = Window.partitionBy("i", "j")
    tot = F.sum("n").over(pair)
    gx = F.sum(F.col("n") * F.col("mx")).over(pair) / tot
    gy = F.sum(F.col("n") * F.col("my")).over(pair) / tot
    spread = partial.withColumn("_gx", gx).withColumn("_gy", gy)
    dx, dy = F.col("mx") - F.col("_gx"), F.col("my") - F.col("_gy")
    merged = spread.groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("m2x") + F.col("n") * dx * dx).alias("sxx"),
        F.sum(F.col("m2y") + F.col("n") * dy * dy).alias("syy"),
        F.sum(F.col("cxy") + F.col("n") * dx * dy).alias("sxy"))
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    r = F.when((F.col("n") >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    # greatest/least skip nulls, so the clamp must not see an undefined coefficient.
    r = F.when(r.isNotNull(), round_half_even(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)),
                                              digits))
    rows = [(i, j, names[i], names[j]) for i in range(k) for j in range(i, k)]
    rows += [(i, j, names[j], names[i]) for i in range(k) for j in range(i + 1, k)]
    grid = small_table(spark, rows, "i int, j int, col_a string, col_b string")
    # The grid lists every ordered pair, so pairs without any complete row still appear.
    return (grid.join(merged.select("i", "j", r.alias("corr")), ["i", "j"], "left")
            .select("col_a", "col_b", "corr"))


def dataset_summary(df: DataFrame, digits: int = 2) -> DataFrame:
    """``position, column, dtype, missing, pct, n_unique`` for every column, in one pass.

    Both the null counts and the distinct counts come from one value-frequency table.
    """
    names = df.columns
    freq = value_frequencies(df, names)
    stats = freq.groupBy("column").agg(
        F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count(F.col("v")).alias("n_unique"))
    schema = schema_profile(df)
    return (schema.join(stats, "column", "left")
            .select("position", "column", "dtype",
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                    round_half_even(F.try_divide(F.col("missing") * F.lit(100.0), F.col("_rows")),
                                    digits).alias("pct"),
                    F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"))
            .repartition(1).sortWithinPartitions("position"))


def missing_and_numeric_profile(df: DataFrame, digits: int = 2) -> DataFrame:
    """Null counts of every column joined with the description of the numeric ones."""
    miss = missing_by_column(df, digits)
    desc = describe_numeric(df, digits=digits)
    out = miss.join(desc, "column", "left")
    return out.repartition(1).sortWithinPartitions("position").select(
        "column", "dtype", "missing", "pct", "count", "mean", "std", "min", "p25", "p50",
        "p75", "max")


__all__ = [
    "correlation_matrix", "dataset_summary", "describe_categorical", "describe_numeric",
    "distinct_counts", "duplicate_rows", "flag_counts", "missing_and_numeric_profile",
    "missing_by_column", "missing_totals", "missing_wide", "nonfinite_counts", "preview",
    "schema_profile", "size_estimate", "table_shape", "top_categories", "value_counts",
    "value_frequencies",
]
