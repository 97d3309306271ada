"""The numbers behind the exploratory charts: histograms, density curves, box plots
and scatter pairs, over the finite values (present, not NaN, not infinite) of each column.

Per-column parameters (minimum, width, bandwidth, fences) form a table with one row per
column; they are read on the driver or broadcast, never per row. Value-level work runs on
the value-frequency table ``(column, value, n)``, so repeated values cost one row each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.exprs import as_double, finite, present, small_table
from prepkit.operators.stats import beside, value_counts_long, with_quantiles

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def finite_stats(df: DataFrame, names: Sequence[str]) -> dict[str, dict]:
    """``{column: {n, min, max, std}}`` over finite values, from one aggregation."""
    names = present(df, names)
    aggs = []
    for i, n in enumerate(names):
        v = as_double(df, n)
        fv = F.when(finite(v), v)
        aggs += [F.count(fv).alias(f"n{i}"), F.min(fv).alias(f"lo{i}"), F.max(fv).alias(f"hi{i}"),
                 F.stddev_samp(fv).alias(f"sd{i}")]
    if not aggs:
        return {}
    row = df.agg(*aggs).collect()[0]
    return {n: {"n": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"],
                "std": row[f"sd{i}"]} for i, n in enumerate(names)}


def histogram_columns(stats: dict[str, dict]) -> list[str]:
    """Columns with at least two distinct finite values."""
    return [c for c, s in stats.items() if s["n"] and s["min"] < s["max"]]


def _edge(lo: float, w: float, i) -> F.Column:
    return F.lit(lo) + i.cast("double") * F.lit(w)


def bin_index(v, lo: float, hi: float, bins: int):
    """Index of the equal-width bin holding ``v``: closed on the left, the last bin closed
    on both sides. An estimate from the scaled offset is moved by one when ``v`` falls
    outside that bin's computed edges, so membership always follows the edges."""
    w = (hi - lo) / bins
    est = F.least(F.floor((v - F.lit(lo)) * F.lit(bins / (hi - lo))), F.lit(bins - 1))
    est = F.greatest(est, F.lit(0))
    down = v < _edge(lo, w, est)
    up = (est < F.lit(bins - 1)) & (v >= _edge(lo, w, est + 1))
    return F.when(down, est - 1).when(up, est + 1).otherwise(est).cast("int")


def histogram(df: DataFrame, names: Sequence[str], bins: int = 25,
              stats: dict[str, dict] | None = None) -> DataFrame:
    """``column, bin, lo, hi, n``: equal-width bins over finite values, empty bins included.

    Columns with fewer than two distinct finite values are skipped.
    """
    spark = df.sparkSession
    stats = stats if stats is not None else finite_stats(df, names)
    kept = histogram_columns(stats)
    schema = "column string, bin int, lo double, hi double, n bigint"
    if not kept:
        return small_table(spark, [], schema)
    entries = []
    for c in kept:
        lo, hi = stats[c]["min"], stats[c]["max"]
        v = as_double(df, c)
        entries.append(F.struct(F.lit(c).alias("column"),
                                F.when(finite(v), bin_index(v, lo, hi, bins)).alias("bin")))
    counts = (df.select(F.inline(F.array(*entries))).filter(F.col("bin").isNotNull())
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = []
    for c in kept:
        lo, hi = stats[c]["min"], stats[c]["max"]
        w = (hi - lo) / bins
        for i in range(bins):
            grid.append((c, i, lo + i * w, hi if i == bins - 1 else lo + (i + 1) * w))
    grid_df = small_table(spark, grid, "column string, bin int, lo double, hi double")
    return (grid_df.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _kde_params(stats: dict[str, dict], points: int, bins: int) -> list[tuple]:
    rows = []
    for c in histogram_columns(stats):
        s = stats[c]
        n, lo, hi, sd = s["n"], s["min"], s["max"], s["std"]
        h = sd * n ** (-0.2)
        rows.append((c, float(n), lo, (hi - lo) / (points - 1), h, (hi - lo) / bins))
    return rows


_PARAMS = "column string, _n double, _lo double, _step double, _h double, _w double"


def _kernel_sums(params: dict[str, tuple], points: int, chunk: int = 2048):
    """Per partition, the kernel sum at each grid point of each column, with NumPy.

    Each task turns its ``(column, value, n)`` rows into at most ``columns x points``
    partial sums; memory stays at ``chunk x points`` doubles whatever the partition size.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for c, g in pdf.groupby("column", sort=False):
                lo, step, h = params[c]
                grid = lo + np.arange(points, dtype="float64") * step
                v = g["value"].to_numpy("float64")
                w = g["n"].to_numpy("float64")
                total = acc.setdefault(c, np.zeros(points))
                for s in range(0, len(v), chunk):
                    z = (grid[None, :] - v[s:s + chunk, None]) / h
                    total += (w[s:s + chunk, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        for c, total in acc.items():
            yield pd.DataFrame({"column": c, "i": np.arange(points, dtype="int32"), "_s": total})

    return run


def _density(weighted: DataFrame, rows: list[tuple], points: int) -> DataFrame:
    """Gaussian kernel sums at ``points`` grid positions from ``(column, value, n)`` rows."""
    spark = weighted.sparkSession
    params = {r[0]: (r[2], r[3], r[4]) for r in rows}
    partial = weighted.select("column", "value", F.col("n").cast("double").alias("n")).mapInPandas(
        _kernel_sums(params, points), "column string, i int, _s double")
    sums = partial.groupBy("column", "i").agg(F.sum("_s").alias("_s"))
    # One row per column: the parameter table is broadcast.
    p = F.broadcast(small_table(spark, rows, _PARAMS))
    density = F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(_SQRT_2PI))
    return sums.join(p, "column").select(
        "column", F.col("i").cast("int").alias("i"),
        (F.col("_lo") + F.col("i").cast("double") * F.col("_step")).alias("x_value"),
        density.alias("density"), (density * F.col("_n") * F.col("_w")).alias("scaled"))


def kde_curve(df: DataFrame, names: Sequence[str], points: int = 200, bins: int = 25,
              stats: dict[str, dict] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """``column, i, x_value, density, scaled``: the exact Gaussian density curve.

    Bandwidth is Scott's rule ``h = std * n^(-1/5)``; ``scaled`` is density times
    ``n * w`` with ``w`` the histogram bin width. Kernel sums run over distinct values
    weighted by their count, times ``points`` grid positions.
    """
    spark = df.sparkSession
    stats = stats if stats is not None else finite_stats(df, names)
    rows = _kde_params(stats, points, bins)
    if not rows:
        return small_table(spark, [], "column string, i int, x_value double, density double, "
                                         "scaled double")
    kept = [r[0] for r in rows]
    weighted = (value_counts_long(df, kept, finite_only=True) if counts is None
                else counts.where(F.col("column").isin(kept)))
    return _density(weighted, rows, points)


def binned_kde_curve(df: DataFrame, names: Sequence[str], points: int = 200, bins: int = 25,
                     per_bandwidth: int = 10,
                     stats: dict[str, dict] | None = None) -> DataFrame:
    """The density curve from pre-binned values, for columns with many distinct values.

    Values are counted in equal-width bins no wider than ``h / per_bandwidth`` and each
    bin's count sits at the mean of its values. Only bins that hold values take part in the
    kernel sums. Keeping each bin's mean makes the
    error second order in ``bin width / h``, about 0.1% of the peak at the default.
    """
    spark = df.sparkSession
    stats = stats if stats is not None else finite_stats(df, names)
    rows = _kde_params(stats, points, bins)
    if not rows:
        return small_table(spark, [], "column string, i int, x_value double, density double, "
                                         "scaled double")
    entries = []
    for c, n, lo, step, h, w in rows:
        hi = stats[c]["max"]
        k = max(256, math.ceil(per_bandwidth * (hi - lo) / h))
        delta = (hi - lo) / k
        v = as_double(df, c)
        j = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(delta)), F.lit(0)), F.lit(k - 1))
        entries.append(F.struct(F.lit(c).alias("column"), F.when(finite(v), j).alias("bin"),
                                v.alias("v")))
    # Each bin's count sits at the mean of its values, which keeps the first moment.
    weighted = (df.select(F.inline(F.array(*entries))).filter(F.col("bin").isNotNull())
                .groupBy("column", "bin")
                .agg(F.avg("v").alias("value"), F.count(F.lit(1)).alias("n")))
    return _density(weighted, rows, points)


def _box_rows(counts: DataFrame, k: float) -> DataFrame:
    """Value-count rows with their column's quartiles, whiskers and a flier flag."""
    r = with_quantiles(counts, (0.25, 0.5, 0.75))
    iqr = F.col("_q2") - F.col("_q0")
    v = F.col("value")
    inside = r.groupBy("column").agg(
        F.max(F.when(v <= F.col("_q2") + F.lit(k) * iqr, v)).alias("_hi"),
        F.min(F.when(v >= F.col("_q0") - F.lit(k) * iqr, v)).alias("_lo"))
    r = (beside(r, inside, ["column"])
         .withColumn("whisker_hi", F.greatest("_q2", "_hi"))
         .withColumn("whisker_lo", F.least("_q0", "_lo")))
    return r.withColumn("_flier", (v > F.col("whisker_hi")) | (v < F.col("whisker_lo")))


def boxplot_stats(df: DataFrame, names: Sequence[str], k: float = 1.5,
                  counts: DataFrame | None = None) -> DataFrame:
    """``column, q1, median, q3, whisker_lo, whisker_hi, n_fliers`` over finite values.

    Whiskers are the most extreme values inside the fences, never inside the box.
    Columns without a finite value are skipped; constant ones are kept.
    """
    names = present(df, names)
    counts = counts if counts is not None else value_counts_long(df, names, finite_only=True)
    return _box_rows(counts, k).groupBy("column").agg(
        F.max("_q0").alias("q1"), F.max("_q1").alias("median"), F.max("_q2").alias("q3"),
        F.max("whisker_lo").alias("whisker_lo"), F.max("whisker_hi").alias("whisker_hi"),
        F.coalesce(F.sum(F.when(F.col("_flier"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_fliers"))


def fliers(counts: DataFrame, boxes: DataFrame) -> DataFrame:
    """``column, value, n`` of the value counts beyond the whiskers of ``boxes``, the :func:`boxplot_stats`."""
    v = F.col("value")
    return (beside(counts, boxes.select("column", "whisker_lo", "whisker_hi"), ["column"])
            .where((v > F.col("whisker_hi")) | (v < F.col("whisker_lo")))
            .select("column", "value", F.col("n").cast("bigint").alias("n")))


def boxplot_fliers(df: DataFrame, names: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column, value, n``: each distinct finite value beyond the whiskers."""
    names = present(df, names)
    counts = value_counts_long(df, names, finite_only=True)
    return (_box_rows(counts, k).filter(F.col("_flier"))
            .select("column", "value", F.col("n").cast("bigint").alias("n")))


def scatter_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``chart_id, x, y``: every row with both values present (infinities stay)."""
    parts = []
    for x, y in pairs:
        xv, yv = as_double(df, x), as_double(df, y)
        parts.append(df.select(F.lit(f"relationship_{y}_{x}").alias("chart_id"),
                               xv.alias("x"), yv.alias("y"))
                     .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_manifest(df: DataFrame, names: Sequence[str], flag: str = "explicit",
                   category: str = "track_genre",
                   pairs: Sequence[tuple[str, str]] = (("danceability", "popularity"),
                                                       ("energy", "popularity")),
                   stats: dict[str, dict] | None = None) -> list[tuple[int, str, str]]:
    """``[(position, chart_id, kind)]`` of the charts the data supports, in report order."""
    names = present(df, names)
    stats = stats if stats is not None else finite_stats(df, names)
    out = []
    for c in names:
        s = stats[c]
        if s["n"] and s["min"] < s["max"]:
            out.append((f"hist_{c}", "histogram"))
    for c in names:
        if stats[c]["n"]:
            out.append((f"box_{c}", "boxplot"))
    if len(names) >= 2:
        out.append(("correlation_heatmap", "heatmap"))
    for c in (flag, category):
        if c in df.columns:
            out.append((f"count_{c}", "count"))
    usable = [(x, y) for x, y in pairs if x in df.columns and y in df.columns]
    if usable:
        row = df.agg(*[F.count_if(as_double(df, x).isNotNull() & as_double(df, y).isNotNull())
                       .alias(f"p{i}") for i, (x, y) in enumerate(usable)]).collect()[0]
        for i, (x, y) in enumerate(usable):
            if row[f"p{i}"]:
                out.append((f"relationship_{y}_{x}", "scatter"))
    return [(i + 1, c, k) for i, (c, k) in enumerate(out)]


def write_chart_data(series: DataFrame, chart_root: str) -> str:
    """Writes one data set per chart, ``<version>/charts/chart_id=<id>``, as a new version
    of ``chart_root`` that replaces the previous run's data sets for readers; returns the
    chart folder."""
    from prepkit.sources import versioned

    target = versioned.publish(series.sparkSession, chart_root, {"charts": series},
                               partition_by={"charts": ["chart_id"]})
    return f"{target}/charts"


__all__ = [
    "binned_kde_curve", "bin_index", "boxplot_fliers", "boxplot_stats",
    "chart_manifest", "finite_stats", "fliers", "histogram", "kde_curve", "scatter_pairs",
    "write_chart_data",
]
