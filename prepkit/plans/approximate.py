"""Approximate profiling jobs over the typed track table, for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FEATURES, OUTLIER_COLUMNS
from prepkit.operators import approx
from prepkit.plans.tables import tracks


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per column (HyperLogLog++, about 1% error)."""
    return approx.approx_distinct_counts(tracks(spark, tables_dir))


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the 14 features, rank error at most 0.01% of the values."""
    return approx.approx_quantiles(tracks(spark, tables_dir), FEATURES)


def approx_iqr_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR outlier counts of the checked columns from approximate quartiles."""
    return approx.approx_iqr_outlier_counts(tracks(spark, tables_dir), OUTLIER_COLUMNS)


def approx_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 20 most frequent genres from bounded per-task summaries."""
    return approx.approx_top_values(tracks(spark, tables_dir), "track_genre", 20)
