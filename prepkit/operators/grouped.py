"""Profiles per group: per category, per export, per track and per hot key.

Grouping keys can be heavily skewed (one genre or artist may hold a large share of the
rows). Every aggregate here is partial-aggregated on the map side, so a hot key reaches
the shuffle as one buffer per task; exact distinct counts shuffle on ``(group, value)``
pairs, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.exprs import col, finite, is_missing, round_half_even, unpivot_values
from prepkit.operators.outliers import outlier_counts_from_counts
from prepkit.operators.stats import beside, describe_counts, describe_long, value_counts_long
from prepkit.sources.versioned import written


def with_group(df: DataFrame, name: str, alias: str = "genre", unknown: str = "Unknown") -> DataFrame:
    """Adds ``alias``: the category as text with null as ``unknown``."""
    return df.withColumn(alias, F.coalesce(col(name).cast("string"), F.lit(unknown)))


def feature_profile_by_group(df: DataFrame, name: str, features: Sequence[str],
                             alias: str = "genre", unknown: str = "Unknown",
                             digits: int = 2) -> DataFrame:
    """``genre, column, count, mean, std, min, p25, p50, p75, max`` per group and feature."""
    g = with_group(df, name, alias, unknown)
    d = describe_long(g, features, group=(alias,))

    def r(c):
        return round_half_even(c, digits)

    return d.select(alias, "column", "count", r(F.col("mean")).alias("mean"),
                    r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
                    r(F.col("q")[0]).alias("p25"), r(F.col("q")[1]).alias("p50"),
                    r(F.col("q")[2]).alias("p75"), r(F.col("max")).alias("max"))


def outliers_by_group(df: DataFrame, name: str, features: Sequence[str], k: float = 1.5,
                      alias: str = "genre", unknown: str = "Unknown") -> DataFrame:
    """``genre, column, n_values, n_outliers`` with fences fitted within each group.

    Works on the ``(genre, column, value, n)`` table partitioned by ``(genre, column)``:
    fences and flags are window columns, so no fence table is joined back.
    """
    g = with_group(df, name, alias, unknown)
    out = outlier_counts_from_counts(value_counts_long(g, features, group=(alias,)), (alias,), k)
    groups = g.select(alias).distinct().select(
        alias, F.explode(F.array(*[F.lit(f) for f in features])).alias("column"))
    return (groups.join(out, [alias, "column"], "left")
            .select(alias, "column", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
                    F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers")))


def repeated_keys(df: DataFrame, key: str = "track_id", row_key: Sequence[str] = ("export_id", "row_no"),
                  category: str = "track_genre", source: str = "export_id",
                  measure: str = "popularity") -> DataFrame:
    """``track_id, n_rows, n_genres, n_exports, min_popularity, max_popularity`` for keys
    recorded in at least two distinct rows. Exact copies of a row count once."""
    rows = df.filter(col(key).isNotNull()).dropDuplicates(list(row_key))
    return (rows.groupBy(col(key).alias(key))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(col(category)).alias("n_genres"),
                 F.count_distinct(col(source)).alias("n_exports"),
                 F.min(col(measure)).alias(f"min_{measure}"),
                 F.max(col(measure)).alias(f"max_{measure}"))
            .filter(F.col("n_rows") >= 2))


def hot_keys(df: DataFrame, name: str = "artists", k: int = 10) -> DataFrame:
    """``<name>, n, share``: the k values holding the most rows, null as its own value.

    Ties at the cut go to the smaller value in binary order; null ranks last.
    """
    total = df.count()
    counts = df.groupBy(col(name).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.col(name).asc_nulls_last()).limit(k)
    share = F.try_divide(F.col("n").cast("double"), F.lit(float(total)))
    return top.select(name, "n", share.alias("share"))


def profile_by_source(df: DataFrame, source: str = "export_id", row_key: str = "row_no",
                      file_columns: Sequence[str] = (), late_after_hours: float = 24.0,
                      key: str = "track_id") -> DataFrame:
    """``export_id, n_rows, n_distinct, missing_cells, rows_with_missing, n_late, n_tracks``
    per loaded export, to spot bad batches."""
    flags = [is_missing(df, c).cast("int") for c in file_columns]
    per_row = F.lit(0)
    for f in flags:
        per_row = per_row + f
    late = F.col("loaded_at") > F.col("exported_at") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(late_after_hours) * 3600.0))
    return (df.select(col(source).alias(source), col(row_key).alias("_row"), per_row.alias("_m"),
                      late.alias("_late"), col(key).alias("_key"))
            .groupBy(source)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("_row").alias("n_distinct"),
                 F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("missing_cells"),
                 F.count_if(F.col("_m") > 0).alias("rows_with_missing"),
                 F.count_if(F.col("_late")).alias("n_late"),
                 F.count_distinct("_key").alias("n_tracks")))


def feature_drift(df: DataFrame, features: Sequence[str], group: str = "export_id") -> DataFrame:
    """``export_id, column, count, mean, p25, p50, p75`` of the finite values of each group,
    beside the whole table's figures, whose names start with ``all_``.

    Both come from one table of value counts, so the rows are read once. A group without
    finite values of a feature has count 0 and null figures there.
    """
    value = F.when(finite(F.col("value")), F.col("value")).alias("value")
    counts = written(unpivot_values(df, features, keep=(group,)).select(col(group), "column", value)
                     .groupBy(col(group), "column", "value").agg(F.count(F.lit(1)).alias("n")))

    def figures(d: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
        quartiles = [F.col("q")[i].alias(f"{prefix}{p}") for i, p in enumerate(("p25", "p50", "p75"))]
        return d.select(*[col(k) for k in keys], F.col("count").alias(f"{prefix}count"),
                        F.col("mean").alias(f"{prefix}mean"), *quartiles)

    own = figures(describe_counts(counts, group=(group,)), (group, "column"))
    whole = describe_counts(counts.groupBy("column", "value").agg(F.sum("n").alias("n")))
    return beside(own, figures(whole, ("column",), "all_"), ("column",))


def load_delays(df: DataFrame, exports: DataFrame, row_key: Sequence[str] = ("export_id", "row_no"),
                feed: str = "source") -> DataFrame:
    """``source, day, n_rows, p25_hours, p50_hours, p75_hours, max_hours``: hours from export to
    arrival, per feed and UTC day of the export.

    Repeated deliveries of a row count once. Delays are counted per export before the feeds
    are joined, so the join sees distinct delays only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int"))
    hours = (F.unix_micros("loaded_at") - F.unix_micros("exported_at")) / F.lit(3.6e9)
    delays = (df.dropDuplicates(list(row_key)).groupBy("export_id", day.alias("day"), hours.alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    counts = written(delays.join(exports.select("export_id", col(feed)), "export_id", "left")
                     .groupBy(col(feed), "day", F.lit("delay").alias("column"), "value")
                     .agg(F.sum("n").alias("n")))
    found = describe_counts(counts, group=(feed, "day"))
    return found.select(col(feed), "day", F.col("count").alias("n_rows"), F.col("q")[0].alias("p25_hours"),
                        F.col("q")[1].alias("p50_hours"), F.col("q")[2].alias("p75_hours"),
                        F.col("max").alias("max_hours"))


def quality_by_feed(exports: DataFrame, status: DataFrame, per_export: DataFrame,
                    feed: str = "source", n_file_columns: int = 21) -> DataFrame:
    """Per feed: exports by status, data rows, missing-cell and late-row shares of the
    typed rows, and exports whose declared row count is wrong or missing.

    ``status`` is the per-export validation (one row per listed export) and
    ``per_export`` the per-export profile of typed rows; both join the export list by
    ``export_id`` and reduce per feed with partial aggregation.
    """
    e = exports.select("export_id", col(feed).alias(feed))
    j = (e.join(status.select("export_id", "status", "data_rows", "malformed_lines",
                              "declared_rows", "declared_match"), "export_id", "left")
         .join(per_export.select("export_id", "n_rows", "missing_cells", "n_late"),
               "export_id", "left"))
    return j.groupBy(feed).agg(
        F.count(F.lit(1)).alias("n_exports"),
        F.count_if(F.col("status") == "loaded").alias("n_loaded"),
        F.count_if(F.col("status") == "raw").alias("n_raw"),
        F.count_if(F.col("status") == "lost").alias("n_lost"),
        F.sum("data_rows").cast("bigint").alias("data_rows"),
        F.coalesce(F.sum("missing_cells"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.try_divide(F.sum("missing_cells").cast("double"),
                     F.sum("n_rows") * F.lit(n_file_columns)).alias("missing_share"),
        F.coalesce(F.sum("n_late"), F.lit(0)).cast("bigint").alias("late_rows"),
        F.try_divide(F.sum("n_late").cast("double"), F.sum("n_rows")).alias("late_share"),
        F.count_if(F.col("declared_match") == F.lit(False)).alias("n_declared_wrong"),
        F.count_if(F.col("declared_rows").isNull()).alias("n_declared_missing"))
