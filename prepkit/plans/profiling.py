"""Profiling jobs over the typed track table.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over the table registered as a view named
``track_records``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FEATURES
from prepkit.operators import profile
from prepkit.plans.sqltext import (
    clean_sql,
    finite_sql,
    mean_sql,
    missing_sql,
    moments_source,
    nan_sql,
    rounded_sql,
    std_sql,
)
from prepkit.plans.tables import TRACK_COLUMN_TYPES, tracks

_NUM = [c for c, t in TRACK_COLUMN_TYPES.items() if t in ("bigint", "double")]
_DBL = [c for c, t in TRACK_COLUMN_TYPES.items() if t == "double"]
_STR = [c for c, t in TRACK_COLUMN_TYPES.items() if t == "string"]


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track table's columns with their position and Spark type."""
    return profile.schema_profile(tracks(spark, tables_dir))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS \"column\", '{t}' AS dtype"
    for i, (c, t) in enumerate(TRACK_COLUMN_TYPES.items()))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, cells, and the number of numeric and text columns."""
    return profile.table_shape(tracks(spark, tables_dir))


TABLE_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, {len(TRACK_COLUMN_TYPES)}::INTEGER AS n_columns,
       count(*) * {len(TRACK_COLUMN_TYPES)} AS total_cells,
       {len(_NUM)}::INTEGER AS n_numeric, {len(_STR)}::INTEGER AS n_categorical
FROM track_records
"""


def size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical size of the track table in kilobytes."""
    return profile.size_estimate(tracks(spark, tables_dir))


_FIXED_BYTES = sum(8 if t in ("bigint", "double", "timestamp") else 1 if t == "boolean" else 0
                   for t in TRACK_COLUMN_TYPES.values())
SIZE_ESTIMATE_SQL = f"""
SELECT {rounded_sql(f"(count(*) * {_FIXED_BYTES} + coalesce(sum("
            + " + ".join(f'coalesce(octet_length(encode("{c}")), 0)' for c in _STR)
            + "), 0))::DOUBLE / 1024e0", 2)} AS size_kb
FROM track_records
"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in every column."""
    return profile.duplicate_rows(tracks(spark, tables_dir))


DUPLICATE_ROWS_SQL = """
SELECT CAST((SELECT count(*) FROM track_records)
          - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_records)) AS BIGINT)
       AS duplicate_rows
"""


def missing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null (or NaN) cells and rows holding at least one."""
    return profile.missing_totals(tracks(spark, tables_dir))


_ROW_MISSING = " + ".join(f"{missing_sql(c)}::INTEGER" for c in TRACK_COLUMN_TYPES)
MISSING_TOTALS_SQL = f"""
SELECT count(*) AS total_rows, CAST(coalesce(sum(m), 0) AS BIGINT) AS total_missing_cells,
       count(*) FILTER (WHERE m > 0) AS rows_with_missing
FROM (SELECT {_ROW_MISSING} AS m FROM track_records)
"""


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-missing values per column."""
    return profile.distinct_counts(tracks(spark, tables_dir))


def _distinct_sql(c: str) -> str:
    if TRACK_COLUMN_TYPES[c] == "double":
        return f'count(DISTINCT CASE WHEN NOT {nan_sql(chr(34) + c + chr(34))} THEN "{c}" + 0.0 END)'
    return f'count(DISTINCT "{c}")'


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_distinct_sql(c)} AS n_unique FROM track_records"
    for c in TRACK_COLUMN_TYPES)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column."""
    return profile.describe_numeric(tracks(spark, tables_dir))


def _stats_sql(d: int) -> str:
    """Statistics over a ``moments_source`` table, rounded at ``d`` decimals."""
    return (f"count(v) AS count, {rounded_sql(mean_sql(), d)} AS mean, "
            f"{rounded_sql(std_sql(), d)} AS std, {rounded_sql('min(v)', d)} AS min, "
            f"{rounded_sql('quantile_cont(v, 0.25)', d)} AS p25, "
            f"{rounded_sql('quantile_cont(v, 0.5)', d)} AS p50, "
            f"{rounded_sql('quantile_cont(v, 0.75)', d)} AS p75, "
            f"{rounded_sql('max(v)', d)} AS max")


def _describe_sql(c: str, d: int) -> str:
    return f"SELECT '{c}' AS \"column\", {_stats_sql(d)} FROM {moments_source(clean_sql(c))}"


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(_describe_sql(c, 2) for c in _NUM)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column."""
    return profile.describe_categorical(tracks(spark, tables_dir))


DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column",
       (SELECT count("{c}") FROM track_records) AS count,
       (SELECT count(DISTINCT "{c}") FROM track_records) AS n_unique,
       (SELECT v FROM (SELECT "{c}" AS v, count(*) AS n FROM track_records
                       WHERE "{c}" IS NOT NULL GROUP BY 1)
        ORDER BY n DESC, encode(v) ASC LIMIT 1) AS top,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM track_records
                            WHERE "{c}" IS NOT NULL GROUP BY "{c}")) AS freq""" for c in _STR)


def nonfinite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, NaN, +inf, -inf and finite counts per floating column."""
    return profile.nonfinite_counts(tracks(spark, tables_dir))


NONFINITE_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS n_null,
       count(*) FILTER (WHERE {nan_sql(chr(34) + c + chr(34))}) AS n_nan,
       count(*) FILTER (WHERE "{c}" = 'infinity'::DOUBLE) AS n_pos_inf,
       count(*) FILTER (WHERE "{c}" = '-infinity'::DOUBLE) AS n_neg_inf,
       count(*) FILTER (WHERE {finite_sql(chr(34) + c + chr(34))}) AS n_finite
FROM track_records""" for c in _DBL)


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks by explicit flag, missing flags counted as Unknown."""
    return profile.flag_counts(tracks(spark, tables_dir), "explicit")


FLAG_COUNTS_SQL = """
SELECT CASE WHEN explicit IS NULL THEN 'Unknown' WHEN explicit THEN 'True' ELSE 'False' END
       AS label, count(*) AS n
FROM track_records GROUP BY 1
"""


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every genre label, missing genres as Unknown."""
    return profile.value_counts(tracks(spark, tables_dir), "track_genre")


VALUE_COUNTS_SQL = """
SELECT coalesce(track_genre, 'Unknown') AS value, count(*) AS n FROM track_records GROUP BY 1
"""


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent genre labels behind the genre bar chart."""
    return profile.top_categories(tracks(spark, tables_dir), "track_genre", 20)


TOP_CATEGORIES_SQL = f"""
SELECT value, n FROM ({VALUE_COUNTS_SQL}) ORDER BY n DESC, encode(value) ASC LIMIT 20
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows in export and row order."""
    return profile.preview(tracks(spark, tables_dir), 10, ("export_id", "row_no"))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 14 features over finite pairs."""
    return profile.correlation_matrix(tracks(spark, tables_dir), FEATURES)


def _corr_sql(a: str, b: str) -> str:
    fa, fb = clean_sql(a), clean_sql(b)
    cond = f"{finite_sql(fa)} AND {finite_sql(fb)}"
    r = f"corr({fa}, {fb}) FILTER (WHERE {cond})"
    sa = f"var_pop({fa}) FILTER (WHERE {cond})"
    sb = f"var_pop({fb}) FILTER (WHERE {cond})"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {sa} > 0 AND {sb} > 0 "
            f"THEN {rounded_sql(f'greatest(least({r}, 1e0), -1e0)', 2)} END AS corr FROM track_records")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_sql(a, b) for a in FEATURES for b in FEATURES)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type, null count and share, and distinct count of every column."""
    return profile.dataset_summary(tracks(spark, tables_dir))


DATASET_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS \"column\", '{t}' AS dtype, "
    f"count(*) FILTER (WHERE {missing_sql(c)}) AS missing, "
    f"{rounded_sql(f'100e0 * count(*) FILTER (WHERE {missing_sql(c)}) / nullif(count(*), 0)', 2)} AS pct, "
    f"{_distinct_sql(c)} AS n_unique FROM track_records"
    for i, (c, t) in enumerate(TRACK_COLUMN_TYPES.items()))


def missing_and_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns have nulls, with the numeric description of the numeric ones."""
    return profile.missing_and_numeric_profile(tracks(spark, tables_dir))


def _profile_sql(c: str, t: str) -> str:
    m = missing_sql(c)
    head = (f"SELECT '{c}' AS \"column\", '{t}' AS dtype, count(*) FILTER (WHERE {m}) AS missing, "
            f"{rounded_sql(f'100e0 * count(*) FILTER (WHERE {m}) / nullif(count(*), 0)', 2)} AS pct, ")
    if c not in _NUM:
        return (head + "CAST(NULL AS BIGINT) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, "
                "NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, "
                "NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM track_records")
    return (f"SELECT '{c}' AS \"column\", '{t}' AS dtype, missing, pct, s.* FROM "
            f"(SELECT count(*) FILTER (WHERE {m}) AS missing, "
            f"{rounded_sql(f'100e0 * count(*) FILTER (WHERE {m}) / nullif(count(*), 0)', 2)} AS pct "
            f"FROM track_records), (SELECT {_stats_sql(2)} FROM {moments_source(clean_sql(c))}) s")


MISSING_AND_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(c, t) for c, t in TRACK_COLUMN_TYPES.items())
