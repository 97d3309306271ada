"""Shared numeric statistics: moments and exact interpolated quantiles per column.

Columns are unpivoted into ``(group..., column, value)`` rows and aggregated per
``(group..., column)``. Every aggregate is partial-aggregated on the map side, so the
shuffle carries one small buffer per task and column, never the rows themselves.

Exact quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted values,
as ``a * (1 - t) + b * t`` between the order statistics ``a`` and ``b`` around it, with
the multiply-add fused into one rounding as DuckDB's ``quantile_cont`` computes it, so
rounded results agree with it to the last bit. They are read from the value-count table
``(group..., column, value, n)``: running counts in value order give each distinct value the
range of ranks it covers, and the two order statistics are picked by rank. A column with very
many distinct values is cut into parts that different tasks sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import col, null_if_nan, unpivot_values
from prepkit.sources.versioned import written

QUARTILES = (0.25, 0.5, 0.75)
# Distinct values of one column, and group, that a task sorts.
VALUES_IN_TASK = 1_000_000


_SPLIT = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def _two_product_error(a: Column, b: Column, p: Column) -> Column:
    """The rounding error of ``p = a * b`` (Dekker), so ``a * b == p + error`` exactly."""
    ca, cb = F.lit(_SPLIT) * a, F.lit(_SPLIT) * b
    a_hi, b_hi = ca - (ca - a), cb - (cb - b)
    a_lo, b_lo = a - a_hi, b - b_hi
    return ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo


def fused_multiply_add(a: Column, b: Column, c: Column) -> Column:
    """``a * b + c`` rounded once, as a fused multiply-add gives it.

    Built from error-free transformations (Dekker's product, Knuth's sum) in plain
    double arithmetic; non-finite inputs fall back to the unfused form.
    """
    p = a * b
    err = _two_product_error(a, b, p)
    s = p + c
    bb = s - p
    sum_err = (p - (s - bb)) + (c - bb)
    fused = s + (err + sum_err)
    ok = (F.abs(a) < F.lit(1e150)) & (F.abs(b) < F.lit(1e150)) & (F.abs(c) < F.lit(1e300))
    return F.when(ok, fused).otherwise(p + c)


def beside(rows: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the columns of ``figures`` to the rows with equal ``keys``; nulls are equal."""
    named = figures.select(*[col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                           *[col(c) for c in figures.columns if c not in keys])
    same = F.lit(True)
    for i, k in enumerate(keys):
        same &= col(k).eqNullSafe(F.col(f"_key{i}"))
    return rows.join(named, same, "left").drop(*[f"_key{i}" for i in range(len(keys))])


def with_quantiles(counts: DataFrame, probs: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """The value-count rows with ``_total`` (present values) and ``_q0 .. _q<k>`` (exact
    quantiles at ``probs``) of their ``(group, column)``."""
    keys = [*group, "column"]
    running = _running_counts(counts, keys)
    return beside(running.select(*[col(c) for c in counts.columns]), _picked(running, probs, keys).select(
        *[col(k) for k in keys], F.col("n_values").alias("_total"),
        *[F.col("q")[i].alias(f"_q{i}") for i in range(len(probs))]), keys)


def _present_count() -> Column:
    return F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))


def _finite_value() -> Column:
    return F.when(F.abs("value") < F.lit(float("inf")), F.col("value"))


def _running_in_task(counts: DataFrame, names: Sequence[Column]) -> DataFrame:
    """:func:`_running_counts` with each column sorted by one task."""
    whole = Window.partitionBy(*names)
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("_n", _present_count())
            .withColumns({"_total": F.sum("_n").over(whole),
                          "_shift": F.coalesce(F.min(_finite_value()).over(whole), F.lit(0.0)),
                          "_cum": F.sum("_n").over(upto)}))


def _running_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``_n`` (count of present values), ``_cum`` (running count in value order),
    ``_total`` and ``_shift`` (the smallest finite value, or 0) per ``(group, column)``.

    Columns with more than ``VALUES_IN_TASK`` distinct values are cut into parts at approximate
    quantiles of these. Each part is sorted on its own and starts from the exact count of the
    parts before it, so that no task sorts a whole column.
    """
    names = [col(k) for k in keys]
    # The counts are read several times from here on, and may come from a scan of all rows.
    counts = written(counts)
    most = counts.groupBy(*names).count().agg(F.max("count")).first()[0] or 0
    parts = -(-most // VALUES_IN_TASK)
    if parts <= 1:
        return _running_in_task(counts, names)
    shares = [i / parts for i in range(1, parts)]
    points = counts.groupBy(*names).agg(F.percentile_approx("value", shares, 1000).alias("_points"))
    part = F.size(F.filter(F.coalesce("_points", F.array()), lambda p: p < F.col("value")))
    placed = beside(counts, points, keys).withColumn("_part", part).withColumn("_n", _present_count()).drop("_points")
    parts = placed.groupBy(*names, "_part").agg(F.sum("_n").alias("_in"), F.min(_finite_value()).alias("_least"))
    whole = Window.partitionBy(*names)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*names, "_part", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before"),
                         F.sum("_in").over(whole).alias("_total"),
                         F.coalesce(F.min("_least").over(whole), F.lit(0.0)).alias("_shift"))
    upto = Window.partitionBy(*names, "_part").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (beside(placed, parts, [*keys, "_part"])
            .withColumn("_cum", F.sum("_n").over(upto) + F.col("_before")))


def _picks(probs: Sequence[float]) -> tuple[list, list]:
    """Aggregates picking the order statistics around each quantile's position, and the
    interpolated quantiles computed from them."""
    first = F.col("_cum") - F.col("_n")

    def covers(rank):
        return (F.col("_n") > 0) & (first <= rank) & (rank < F.col("_cum"))

    aggs, qs = [], []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_total") - F.lit(1)).cast("double")
        k = F.floor(pos)
        aggs += [F.max(F.when(covers(k), F.col("value"))).alias(f"_a{i}"),
                 F.max(F.when(covers(k + 1), F.col("value"))).alias(f"_b{i}"),
                 F.max(pos - k).alias(f"_t{i}")]
        a, b, t = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_t{i}")
        qs.append(F.when((t == 0) | b.isNull(), a)
                  .otherwise(fused_multiply_add(a, F.lit(1.0) - t, b * t)))
    return aggs, qs


def describe_counts(counts: DataFrame, probs: Sequence[float] = QUARTILES,
                    group: Sequence[str] = ()) -> DataFrame:
    """``group..., column, count, mean, std, min, q, max`` from ``group..., column, value,
    n`` rows (a null ``value`` row counts missing cells and only keeps the group).

    One window gives running counts; one aggregation picks the order statistics and sums
    the moments of the values less the smallest finite one, which stay exact for large values
    with a small spread.
    """
    keys = [*[col(g) for g in group], F.col("column")]
    aggs, qs = _picks(probs)
    present_ = F.col("_n") > 0
    d = F.col("value") - F.col("_shift")
    agg = _running_counts(counts, [*group, "column"]).groupBy(*keys).agg(
        F.max("_total").alias("count"), F.max("_shift").alias("_shift"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.sum(F.when(present_, F.col("_n") * d)).alias("_s1"),
        F.sum(F.when(present_, F.col("_n") * d * d)).alias("_s2"), *aggs)
    n = F.col("count").cast("double")
    mean = F.col("_shift") + F.try_divide(F.col("_s1"), n)
    m2 = F.col("_s2") - F.try_divide(F.col("_s1") * F.col("_s1"), n)
    var = F.try_divide(F.greatest(m2, F.lit(0.0)), n - F.lit(1.0))
    std = F.when(F.col("count") >= 2, F.sqrt(var))
    return agg.select(*keys, F.col("count").cast("bigint").alias("count"),
                      null_if_nan(mean).alias("mean"), null_if_nan(std).alias("std"),
                      "min", F.array(*qs).alias("q"), "max")


def exact_quantiles(counts: DataFrame, probs: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """``group..., column, n_values, q``: exact interpolated quantiles from value counts
    (``group..., column, value, n`` with present values); ``q`` aligns with ``probs``."""
    keys = [*group, "column"]
    return _picked(_running_counts(counts, keys), probs, keys)


def _picked(running: DataFrame, probs: Sequence[float], keys: Sequence[str]) -> DataFrame:
    aggs, qs = _picks(probs)
    names = [col(k) for k in keys]
    agg = running.groupBy(*names).agg(F.max("_total").alias("n_values"), *aggs)
    return agg.select(*names, "n_values", F.array(*qs).alias("q"))


def describe_long(df: DataFrame, names: Sequence[str], group: Sequence[str] = (),
                  probs: Sequence[float] = QUARTILES) -> DataFrame:
    """``group..., column, count, mean, std, min, q, max`` over present, non-NaN values.

    ``std`` is the sample deviation (null below two values); ``q`` holds the exact
    quantiles at ``probs``. Infinite values take part; undefined results are null.
    One shuffle builds the value counts; one window pass over them gives everything.
    """
    long = unpivot_values(df, names, keep=group)
    keys = [*[col(g) for g in group], "column"]
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    return describe_counts(counts, probs, group)


def value_counts_long(df: DataFrame, names: Sequence[str], group: Sequence[str] = (),
                      finite_only: bool = False) -> DataFrame:
    """``group..., column, value, n``: how often each present value occurs per column.

    The partial aggregate collapses repeats inside each task before the shuffle, so the
    shuffled volume is the number of distinct values per task, not the row count.
    """
    long = unpivot_values(df, names, keep=group)
    cond = F.col("value").isNotNull()
    if finite_only:
        cond = F.abs(F.col("value")) < F.lit(float("inf"))
    return (long.filter(cond)
            .groupBy(*[col(g) for g in group], "column", "value")
            .agg(F.count(F.lit(1)).alias("n")))
