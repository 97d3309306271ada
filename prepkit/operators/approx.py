"""Approximate profiling in bounded memory, for tables too large for exact answers.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size sketch
  per column and task, merged in the shuffle.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``) whose rank error is
  at most ``n / accuracy``; reported values are values of the column.
* Frequent categories use mergeable Misra-Gries summaries: each task keeps at most
  ``capacity`` counters, so every reported count is low by at most ``n / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.exprs import (
    as_double,
    col,
    kind_of,
    long_table,
    nan_to_null,
    present,
    small_table,
)


def approx_distinct_counts(df: DataFrame, names: Sequence[str] | None = None,
                           rsd: float = 0.01) -> DataFrame:
    """``column, n_unique_approx``: distinct values that are not null or NaN."""
    names = list(names) if names is not None else df.columns
    entries = []
    for n in names:
        c = col(n)
        if kind_of(df.schema[n].dataType) in ("floating", "decimal"):
            c = nan_to_null(c.cast("double"))
        # A 64-bit hash of the typed value gives every column one sketch input type.
        entries.append(F.struct(F.lit(n).alias("column"),
                                F.when(c.isNotNull(), F.xxhash64(c)).alias("h")))
    sketches = (df.select(F.inline(F.array(*entries)))
                .groupBy("column").agg(F.approx_count_distinct("h", rsd).alias("n_unique_approx")))
    cols = small_table(df.sparkSession, [(n,) for n in names], "column string")
    return cols.join(sketches, "column", "left").select(
        "column", F.coalesce("n_unique_approx", F.lit(0)).cast("bigint").alias("n_unique_approx"))


def approx_quantiles(df: DataFrame, names: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """``column, p25, p50, p75`` (one column per prob) with rank error ``<= n / accuracy``."""
    names = present(df, names)
    ps = F.array(*[F.lit(float(p)) for p in probs])
    wide = df.agg(*[F.percentile_approx(as_double(df, n), ps, accuracy).alias(f"q{i}")
                    for i, n in enumerate(names)])
    labels = [f"p{int(round(p * 100))}" for p in probs]
    rows = [{"column": F.lit(n), **{lab: F.col(f"q{i}")[j] for j, lab in enumerate(labels)}}
            for i, n in enumerate(names)]
    return wide.select(long_table(rows))


def approx_iqr_outlier_counts(df: DataFrame, names: Sequence[str], k: float = 1.5,
                              accuracy: int = 10000) -> DataFrame:
    """``column, q1, q3, n_outliers`` with approximate quartiles and the fences they imply."""
    names = present(df, names)
    q = {r["column"]: (r["p25"], r["p75"])
         for r in approx_quantiles(df, names, (0.25, 0.75), accuracy).collect()}
    aggs = []
    for i, n in enumerate(names):
        q1, q3 = q.get(n, (None, None))
        if q1 is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o{i}"))
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        v = as_double(df, n)
        aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"))
    wide = df.agg(*aggs)
    rows = [{"column": F.lit(n), "q1": F.lit(q.get(n, (None, None))[0]).cast("double"),
             "q3": F.lit(q.get(n, (None, None))[1]).cast("double"), "n_outliers": F.col(f"o{i}")}
            for i, n in enumerate(names)]
    return wide.select(long_table(rows))


def _misra_gries(name: str, capacity: int, unknown: str):
    import pandas as pd

    def run(batches):
        counters: dict[str, int] = {}
        for pdf in batches:
            values = pdf[name].astype(object).where(pdf[name].notna(), unknown)
            for v, c in values.value_counts(sort=False).items():
                counters[v] = counters.get(v, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        yield pd.DataFrame({"value": pd.Series(list(counters), dtype="object"),
                            "n": pd.Series(list(counters.values()), dtype="int64")})

    return run


def approx_top_values(df: DataFrame, name: str = "track_genre", k: int = 20,
                      capacity: int = 2000, unknown: str = "Unknown") -> DataFrame:
    """``value, n_approx``: the k most frequent values from per-task Misra-Gries summaries.

    Each task keeps at most ``capacity`` counters; the summaries are summed per value in
    the shuffle, so every ``n_approx`` is below the true count by at most
    ``rows / (capacity + 1)``, and any value more frequent than the true k-th by twice
    that margin is reported.
    """
    sketch = df.select(col(name).cast("string").alias(name)).mapInPandas(
        _misra_gries(name, capacity, unknown), "value string, n long")
    merged = sketch.groupBy("value").agg(F.sum("n").alias("n_approx"))
    return merged.orderBy(F.desc("n_approx"), F.asc("value")).limit(k)
