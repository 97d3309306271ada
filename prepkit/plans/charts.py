"""Exploratory-chart jobs over the typed track table: the numbers behind each chart,
the list of supported charts, and the whole report written one data set per chart.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``track_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.config import FEATURES
from prepkit.functions.exprs import small_table
from prepkit.operators import distributions as dist
from prepkit.operators import profile
from prepkit.operators.stats import value_counts_long
from prepkit.plans.sqltext import clean_sql, finite_sql
from prepkit.plans.tables import output_dir, tracks
from prepkit.sources.versioned import written

_PAIRS = (("danceability", "popularity"), ("energy", "popularity"))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """25-bin histograms of the finite values of each feature, empty bins included."""
    return dist.histogram(tracks(spark, tables_dir), FEATURES)


def _finite_long_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {clean_sql(c)} AS value FROM track_records "
        f"WHERE {finite_sql(clean_sql(c))}" for c in FEATURES)


_STATS = (f"SELECT \"column\", min(value) AS lo, max(value) AS hi, count(*) AS n, "
          f"stddev_samp(value) AS sd FROM ({_finite_long_sql()}) GROUP BY 1 HAVING min(value) < max(value)")

HISTOGRAM_SQL = f"""
WITH v AS ({_finite_long_sql()}), s AS ({_STATS}),
b AS (SELECT s."column", i AS bin, s.lo + i * ((s.hi - s.lo) / 25) AS lo,
             CASE WHEN i = 24 THEN s.hi ELSE s.lo + (i + 1) * ((s.hi - s.lo) / 25) END AS hi
      FROM s, range(25) t(i))
SELECT b."column", b.bin::INTEGER AS bin, b.lo, b.hi,
       (SELECT count(*) FROM v WHERE v."column" = b."column" AND v.value >= b.lo
          AND (v.value < b.hi OR (b.bin = 24 AND v.value <= b.hi))) AS n
FROM b
"""


def kde_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density curve at 200 points over each histogram column."""
    return dist.kde_curve(tracks(spark, tables_dir), FEATURES)


def _kde_sql(value_table: str) -> str:
    return f"""
WITH v AS ({value_table}), s AS ({_STATS}),
p AS (SELECT "column", n, lo, (hi - lo) / 199 AS step, sd * pow(n, -0.2) AS h, (hi - lo) / 25 AS w
      FROM s),
g AS (SELECT p.*, i, p.lo + i * p.step AS x FROM p, range(200) t(i)),
d AS (SELECT g."column", g.i, any_value(g.x) AS x, any_value(g.n) AS n, any_value(g.h) AS h,
             any_value(g.w) AS w, sum(exp(-0.5 * ((g.x - v.value) / g.h) ^ 2)) AS s
      FROM g JOIN v ON v."column" = g."column" GROUP BY 1, 2)
SELECT "column", i::INTEGER AS i, x AS x_value, s / (n * h * sqrt(2 * pi())) AS density,
       s / (n * h * sqrt(2 * pi())) * n * w AS scaled
FROM d
"""


KDE_CURVE_SQL = _kde_sql(_finite_long_sql())


def binned_kde_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The density curve computed from pre-binned values (bounded work per column)."""
    return dist.binned_kde_curve(tracks(spark, tables_dir), FEATURES)


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and flier counts of each feature."""
    return dist.boxplot_stats(tracks(spark, tables_dir), FEATURES)


_BOX = f"""
v AS ({_finite_long_sql()}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1),
w AS (SELECT q.*, greatest(q.q3, (SELECT max(value) FROM v WHERE v."column" = q."column"
                                   AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi,
             least(q.q1, (SELECT min(value) FROM v WHERE v."column" = q."column"
                          AND v.value >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo FROM q)
"""

BOXPLOT_STATS_SQL = f"""
WITH {_BOX}
SELECT "column", q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM v WHERE v."column" = w."column"
          AND (v.value > w.whisker_hi OR v.value < w.whisker_lo)) AS n_fliers
FROM w
"""


def boxplot_fliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point beyond the box-plot whiskers, with its multiplicity."""
    return dist.boxplot_fliers(tracks(spark, tables_dir), FEATURES)


BOXPLOT_FLIERS_SQL = f"""
WITH {_BOX}
SELECT v."column", v.value, count(*) AS n FROM v JOIN w ON v."column" = w."column"
WHERE v.value > w.whisker_hi OR v.value < w.whisker_lo GROUP BY 1, 2
"""


def scatter_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All points behind the popularity scatter charts."""
    return dist.scatter_pairs(tracks(spark, tables_dir), _PAIRS)


SCATTER_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT 'relationship_{y}_{x}' AS chart_id, {clean_sql(x)} AS x, {clean_sql(y)} AS y "
    f"FROM track_records WHERE {clean_sql(x)} IS NOT NULL AND {clean_sql(y)} IS NOT NULL"
    for x, y in _PAIRS)


def eda_series(df: DataFrame, features=FEATURES, flag: str = "explicit",
               category: str = "track_genre", pairs=_PAIRS, top_k: int = 20,
               stats: dict | None = None) -> DataFrame:
    """Every chart's data as one long table ``chart_id, kind, series, label, x, y``."""
    stats = stats if stats is not None else dist.finite_stats(df, features)
    parts = []
    h = dist.histogram(df, features, stats=stats)
    parts.append(h.select(F.concat(F.lit("hist_"), "column").alias("chart_id"),
                          F.lit("histogram").alias("kind"), F.lit("count").alias("series"),
                          F.col("bin").cast("string").alias("label"), F.col("lo").alias("x"),
                          F.col("n").cast("double").alias("y")))
    # Curves, boxes and fliers all come from how often each value occurs, which is counted once.
    counts = written(value_counts_long(df, features, finite_only=True))
    k = dist.kde_curve(df, features, stats=stats, counts=counts)
    parts.append(k.select(F.concat(F.lit("hist_"), "column").alias("chart_id"),
                          F.lit("histogram").alias("kind"), F.lit("density").alias("series"),
                          F.col("i").cast("string").alias("label"), F.col("x_value").alias("x"),
                          F.col("scaled").alias("y")))
    b = written(dist.boxplot_stats(df, features, counts=counts))
    stat_names = ("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers")
    parts.append(b.select(F.concat(F.lit("box_"), "column").alias("chart_id"),
                          F.lit("boxplot").alias("kind"),
                          F.inline(F.array(*[F.struct(F.lit(s).alias("series"),
                                                      F.lit(None).cast("string").alias("label"),
                                                      F.lit(None).cast("double").alias("x"),
                                                      F.col(s).cast("double").alias("y"))
                                             for s in stat_names]))))
    fl = dist.fliers(counts, b)
    parts.append(fl.select(F.concat(F.lit("box_"), "column").alias("chart_id"),
                           F.lit("boxplot").alias("kind"), F.lit("flier").alias("series"),
                           F.col("n").cast("string").alias("label"), F.col("value").alias("x"),
                           F.col("n").cast("double").alias("y")))
    c = profile.correlation_matrix(df, features)
    parts.append(c.select(F.lit("correlation_heatmap").alias("chart_id"),
                          F.lit("heatmap").alias("kind"), F.col("col_a").alias("series"),
                          F.col("col_b").alias("label"), F.lit(None).cast("double").alias("x"),
                          F.col("corr").alias("y")))
    if flag in df.columns:
        fc = profile.flag_counts(df, flag)
        parts.append(fc.select(F.lit(f"count_{flag}").alias("chart_id"),
                               F.lit("count").alias("kind"), F.lit("count").alias("series"),
                               F.col("label"), F.lit(None).cast("double").alias("x"),
                               F.col("n").cast("double").alias("y")))
    if category in df.columns:
        tc = profile.top_categories(df, category, top_k)
        parts.append(tc.select(F.lit(f"count_{category}").alias("chart_id"),
                               F.lit("count").alias("kind"), F.lit("count").alias("series"),
                               F.col("value").alias("label"), F.lit(None).cast("double").alias("x"),
                               F.col("n").cast("double").alias("y")))
        # The chart shows the most frequent ones; the report holds them all.
        vc = profile.value_counts(df, category)
        parts.append(vc.select(F.lit(f"count_{category}").alias("chart_id"),
                               F.lit("count").alias("kind"), F.lit("all").alias("series"),
                               F.col("value").alias("label"), F.lit(None).cast("double").alias("x"),
                               F.col("n").cast("double").alias("y")))
    sp = dist.scatter_pairs(df, pairs)
    parts.append(sp.select("chart_id", F.lit("scatter").alias("kind"),
                           F.lit("point").alias("series"), F.lit(None).cast("string").alias("label"),
                           "x", "y"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_figures(df: DataFrame) -> DataFrame:
    """Rows, columns, repeated rows, and missing cells of every column, in the form of chart series."""
    def series(figures: DataFrame, name: str) -> DataFrame:
        return figures.select(F.lit("table_figures").alias("chart_id"), F.lit("table").alias("kind"),
                              F.lit(name).alias("series"), "label", F.lit(None).cast("double").alias("x"), "y")

    def entries(row: DataFrame) -> DataFrame:
        return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("y"))
                                             for c in row.columns])))

    missing = profile.missing_by_column(df).select(F.col("column").alias("label"), F.col("missing").cast("double").alias("y"))
    return (series(entries(profile.table_shape(df)), "shape").unionByName(series(entries(profile.duplicate_rows(df)), "repeats"))
            .unionByName(series(missing, "missing")))


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart series and the table's figures as one long table, also written one data set per chart."""
    df = tracks(spark, tables_dir)
    series = eda_series(df).unionByName(table_figures(df))
    chart_dir = dist.write_chart_data(series, output_dir(spark, "eda_report", tables_dir))
    return spark.read.parquet(chart_dir)


def chart_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charts the track data supports, in report order; each chart's data set is
    written under the chart folder, replacing the previous run's."""
    df = tracks(spark, tables_dir)
    stats = dist.finite_stats(df, FEATURES)
    rows = dist.chart_manifest(df, FEATURES, stats=stats)
    dist.write_chart_data(eda_series(df, stats=stats), output_dir(spark, "chart_manifest", tables_dir))
    return small_table(spark, rows, "position int, chart_id string, kind string")
