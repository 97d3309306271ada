"""Catalogue-level jobs: profiles per genre, per export, per track and per artist value,
and the current-track table kept by merging exports.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``track_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FEATURES, FILE_COLUMNS
from prepkit.operators import grouped
from prepkit.plans.sqltext import (
    clean_sql,
    finite_sql,
    mean_sql,
    missing_sql,
    moments_source,
    quantiles_sql,
    rounded_sql,
    std_sql,
)
from prepkit.plans.tables import EXPORTS_TABLE, output_dir, read_table, tracks
from prepkit.sources import snapshot


def genre_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of each feature within each genre (null genre as Unknown)."""
    return grouped.feature_profile_by_group(tracks(spark, tables_dir), "track_genre", FEATURES)


_G = "coalesce(track_genre, 'Unknown')"
GENRE_FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT g AS genre, '{c}' AS \"column\", count(v) AS count, "
    f"{rounded_sql(mean_sql(), 2)} AS mean, {rounded_sql(std_sql(), 2)} AS std, "
    f"{rounded_sql('min(v)', 2)} AS min, {rounded_sql('quantile_cont(v, 0.25)', 2)} AS p25, "
    f"{rounded_sql('quantile_cont(v, 0.5)', 2)} AS p50, "
    f"{rounded_sql('quantile_cont(v, 0.75)', 2)} AS p75, {rounded_sql('max(v)', 2)} AS max "
    f"FROM {moments_source(clean_sql(c), group_sql=_G)} GROUP BY g"
    for c in FEATURES)


def outliers_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR outlier counts of each feature with fences fitted within each genre."""
    return grouped.outliers_by_group(tracks(spark, tables_dir), "track_genre", FEATURES)


_LONG_BY_GENRE = " UNION ALL ".join(
    f"SELECT {_G} AS genre, '{c}' AS \"column\", {clean_sql(c)} AS value FROM track_records"
    for c in FEATURES)
OUTLIERS_BY_GENRE_SQL = f"""
WITH v AS ({_LONG_BY_GENRE}),
f AS (SELECT genre, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY 1, 2)
SELECT v.genre, v."column", count(v.value) AS n_values,
       count(v.value) FILTER (WHERE v.value < f.q1 - 1.5 * (f.q3 - f.q1)
                                 OR v.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS n_outliers
FROM v JOIN f ON v.genre = f.genre AND v."column" = f."column" GROUP BY 1, 2
"""


def duplicate_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks recorded in more than one row, with their spread of genres, exports and
    popularity."""
    return grouped.repeated_keys(tracks(spark, tables_dir))


DUPLICATE_TRACK_IDS_SQL = """
WITH r AS (SELECT DISTINCT ON (export_id, row_no) * FROM track_records WHERE track_id IS NOT NULL)
SELECT track_id, count(*) AS n_rows, count(DISTINCT track_genre) AS n_genres,
       count(DISTINCT export_id) AS n_exports, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity
FROM r GROUP BY track_id HAVING count(*) >= 2
"""


def hot_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows held by each of the ten most frequent artists values."""
    return grouped.hot_keys(tracks(spark, tables_dir), "artists", 10)


HOT_KEY_PROFILE_SQL = """
SELECT artists, count(*) AS n, count(*) / (SELECT count(*) FROM track_records)::DOUBLE AS share
FROM track_records GROUP BY artists
ORDER BY n DESC, encode(artists) ASC NULLS LAST LIMIT 10
"""


def profile_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded export: rows, repeated deliveries, missing cells and late arrivals."""
    return grouped.profile_by_source(tracks(spark, tables_dir), file_columns=FILE_COLUMNS)


_ROW_MISSING = " + ".join(f"{missing_sql(c)}::INTEGER" for c in FILE_COLUMNS)
PROFILE_BY_EXPORT_SQL = f"""
SELECT export_id, count(*) AS n_rows, count(DISTINCT row_no) AS n_distinct,
       CAST(sum({_ROW_MISSING}) AS BIGINT) AS missing_cells,
       count(*) FILTER (WHERE {_ROW_MISSING} > 0) AS rows_with_missing,
       count(*) FILTER (WHERE loaded_at > exported_at + INTERVAL 24 HOUR) AS n_late,
       count(DISTINCT track_id) AS n_tracks
FROM track_records GROUP BY export_id
"""


def feature_drift_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and quartiles of each feature per export beside the whole table's, to
    spot feeds or days whose values drift."""
    exports = read_table(spark, tables_dir, EXPORTS_TABLE).select("export_id", "source", "exported_at")
    drift = grouped.feature_drift(tracks(spark, tables_dir), FEATURES)
    return drift.join(exports, "export_id", "left").select(
        "export_id", "source", "exported_at", *[c for c in drift.columns if c != "export_id"])


_FINITE_BY_EXPORT = " UNION ALL ".join(
    f"SELECT export_id, '{c}' AS \"column\", "
    f"CASE WHEN {finite_sql(chr(34) + c + chr(34))} THEN CAST(\"{c}\" AS DOUBLE) END AS v FROM track_records"
    for c in FEATURES)
_Q1, _Q2, _Q3 = quantiles_sql("v")
FEATURE_DRIFT_BY_EXPORT_SQL = f"""
WITH v AS ({_FINITE_BY_EXPORT}),
own AS (SELECT export_id, "column", count(v) AS count, avg(v) AS mean, {_Q1} AS p25, {_Q2} AS p50, {_Q3} AS p75
        FROM v GROUP BY 1, 2),
whole AS (SELECT "column", count(v) AS all_count, avg(v) AS all_mean, {_Q1} AS all_p25, {_Q2} AS all_p50,
                 {_Q3} AS all_p75 FROM v GROUP BY 1)
SELECT own.export_id, e.source, e.exported_at, own."column", count, mean, p25, p50, p75,
       all_count, all_mean, all_p25, all_p50, all_p75
FROM own JOIN whole ON whole."column" = own."column" LEFT JOIN track_exports e ON e.export_id = own.export_id
"""


def load_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and maximum of the hours between export and arrival, per feed and export
    day, to size the lateness that streaming jobs allow for."""
    return grouped.load_delays(tracks(spark, tables_dir), read_table(spark, tables_dir, EXPORTS_TABLE))


LOAD_DELAY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT export_id, row_no, exported_at, loaded_at FROM track_records),
d AS (SELECT e.source, CAST(r.exported_at AS DATE) AS day,
             (epoch_us(r.loaded_at) - epoch_us(r.exported_at)) / 3.6e9::DOUBLE AS h
      FROM r LEFT JOIN track_exports e ON e.export_id = r.export_id)
SELECT source, day, count(*) AS n_rows, quantile_cont(h, 0.25) AS p25_hours,
       quantile_cont(h, 0.5) AS p50_hours, quantile_cont(h, 0.75) AS p75_hours, max(h) AS max_hours
FROM d GROUP BY 1, 2
"""


def current_track_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-track table after merging every export: per track and genre, the
    newest exported version. Re-running merges nothing new and changes nothing."""
    table_dir = output_dir(spark, "current_track_snapshot", tables_dir)
    snapshot.merge_exports(spark, tracks(spark, tables_dir), table_dir)
    return snapshot.current_table(snapshot.read_current(spark, table_dir))


CURRENT_TRACK_SNAPSHOT_SQL = """
WITH r AS (SELECT DISTINCT ON (export_id, row_no) * FROM track_records WHERE track_id IS NOT NULL),
k AS (SELECT track_id, track_genre, count(*) AS n_versions,
             max((exported_at, export_id, row_no)) AS v
      FROM r GROUP BY track_id, track_genre)
SELECT k.track_id, k.track_genre, r.export_id, r.row_no, r.exported_at, r.popularity,
       r.duration_ms, r.explicit, k.n_versions
FROM k JOIN r ON r.track_id = k.track_id AND r.track_genre IS NOT DISTINCT FROM k.track_genre
     AND r.exported_at = k.v[1] AND r.export_id = k.v[2] AND r.row_no = k.v[3]
"""
