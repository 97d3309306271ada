"""Outlier and missing-value jobs over the typed track table.

Each job takes ``(spark, tables_dir)``; the ``*_SQL`` constants state the same results in
DuckDB SQL over the view ``track_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FEATURES, OUTLIER_COLUMNS
from prepkit.operators import missing, outliers
from prepkit.plans.sqltext import clean_sql, missing_sql, rounded_sql
from prepkit.plans.tables import TRACK_COLUMN_TYPES, tracks

_KEY = ("export_id", "row_no")


def _fences_sql(cols, k: float = 1.5) -> str:
    parts = []
    for c in cols:
        v = clean_sql(c)
        parts.append(f"SELECT '{c}' AS \"column\", quantile_cont({v}, 0.25) AS q1, "
                     f"quantile_cont({v}, 0.75) AS q3 FROM track_records")
    return (f"SELECT \"column\", q1, q3, q3 - q1 AS iqr, q1 - {k} * (q3 - q1) AS lower, "
            f"q3 + {k} * (q3 - q1) AS upper FROM ({' UNION ALL '.join(parts)})")


def _long_sql(cols) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {clean_sql(c)} AS value "
                              "FROM track_records" for c in cols)


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.5 IQR fences of the row number and the 14 features."""
    return outliers.iqr_bounds(tracks(spark, tables_dir), OUTLIER_COLUMNS)


IQR_BOUNDS_SQL = _fences_sql(OUTLIER_COLUMNS)


def iqr_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences, per checked column."""
    return outliers.iqr_outlier_counts(tracks(spark, tables_dir), OUTLIER_COLUMNS)


IQR_OUTLIER_COUNTS_SQL = f"""
WITH f AS ({IQR_BOUNDS_SQL}), v AS ({_long_sql(OUTLIER_COLUMNS)})
SELECT f."column", count(v.value) FILTER (WHERE v.value < f.lower OR v.value > f.upper) AS n_outliers
FROM f LEFT JOIN v ON v."column" = f."column" GROUP BY f."column"
"""


def iqr_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier cells, rows with any outlier, the largest column count, columns examined."""
    return outliers.iqr_outlier_summary(tracks(spark, tables_dir), OUTLIER_COLUMNS)


def _row_flags_sql() -> str:
    flags = []
    for c in OUTLIER_COLUMNS:
        v = clean_sql(c)
        flags.append(f"coalesce({v} < (SELECT lower FROM f WHERE \"column\" = '{c}') OR "
                     f"{v} > (SELECT upper FROM f WHERE \"column\" = '{c}'), false)::INTEGER "
                     f"AS o_{c}")
    return ", ".join(flags)


IQR_OUTLIER_SUMMARY_SQL = f"""
WITH f AS ({IQR_BOUNDS_SQL}),
r AS (SELECT {_row_flags_sql()} FROM track_records),
c AS (SELECT {", ".join(f"sum(o_{c}) AS s_{c}" for c in OUTLIER_COLUMNS)},
             count(*) FILTER (WHERE {" + ".join(f"o_{c}" for c in OUTLIER_COLUMNS)} > 0) AS rows
      FROM r)
SELECT CAST({" + ".join(f"coalesce(s_{c}, 0)" for c in OUTLIER_COLUMNS)} AS BIGINT) AS n_outliers,
       CAST(rows AS BIGINT) AS n_rows_with_outlier,
       CAST(greatest({", ".join(f"coalesce(s_{c}, 0)" for c in OUTLIER_COLUMNS)}) AS BIGINT)
       AS max_outliers,
       {len(OUTLIER_COLUMNS)}::INTEGER AS n_numeric_columns
FROM c
"""


def iqr_clip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences, outlier count and range before and after clipping danceability."""
    return outliers.iqr_clip_report(tracks(spark, tables_dir), "danceability")


_D = clean_sql("danceability")
_CLIPPED = (f"CASE WHEN {_D} < f.lower THEN f.lower WHEN {_D} > f.upper THEN f.upper "
            f"ELSE {_D} END")
IQR_CLIP_REPORT_SQL = f"""
WITH f AS ({_fences_sql(["danceability"])})
SELECT 'danceability' AS "column", {rounded_sql("any_value(f.q1)", 4)} AS q1,
       {rounded_sql("any_value(f.q3)", 4)} AS q3, {rounded_sql("any_value(f.iqr)", 4)} AS iqr,
       {rounded_sql("any_value(f.lower)", 4)} AS lower_bound,
       {rounded_sql("any_value(f.upper)", 4)} AS upper_bound,
       count(*) FILTER (WHERE {_D} < f.lower OR {_D} > f.upper) AS n_outliers,
       {rounded_sql(f"min({_D})", 4)} AS min_before, {rounded_sql(f"max({_D})", 4)} AS max_before,
       {rounded_sql(f"min({_CLIPPED})", 4)} AS min_after,
       {rounded_sql(f"max({_CLIPPED})", 4)} AS max_after
FROM track_records, f
"""


def clip_danceability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's danceability clamped to the whole table's 1.5 IQR fences."""
    return outliers.clip_column(tracks(spark, tables_dir), "danceability", _KEY)


CLIP_DANCEABILITY_SQL = f"""
WITH f AS ({_fences_sql(["danceability"])})
SELECT export_id, row_no, danceability, {_CLIPPED} AS danceability_clipped
FROM track_records, f
"""


def row_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping every incomplete row would cost, and whether it is under 5%."""
    return missing.row_drop_report(tracks(spark, tables_dir))


def column_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-or-keep verdict for every column with missing values, at 30%."""
    return missing.column_drop_report(tracks(spark, tables_dir))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track table without its columns that are more than 30% missing."""
    return missing.drop_sparse_columns(tracks(spark, tables_dir), 30.0)


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track rows with no missing value in any column."""
    return missing.drop_null_rows(tracks(spark, tables_dir))


_ANY_MISSING = " OR ".join(missing_sql(c) for c in TRACK_COLUMN_TYPES)
DROP_NULL_ROWS_SQL = f"SELECT * FROM track_records WHERE NOT ({_ANY_MISSING})"

ROW_DROP_REPORT_SQL = f"""
SELECT (count(*) - count(*) FILTER (WHERE NOT ({_ANY_MISSING}))) < count(*) * 0.05e0 AS applicable,
       count(*) AS rows_before, count(*) FILTER (WHERE NOT ({_ANY_MISSING})) AS rows_after,
       count(*) - count(*) FILTER (WHERE NOT ({_ANY_MISSING})) AS rows_dropped,
       {rounded_sql(f"100e0 * (count(*) - count(*) FILTER (WHERE NOT ({_ANY_MISSING}))) "
                    "/ nullif(count(*), 0)", 4)} AS pct_dropped,
       'x' AS reason
FROM track_records
"""


def _fill_sql(c: str, strategy: str) -> str:
    agg = "avg" if strategy == "mean" else "median"
    v = clean_sql(c)
    if strategy == "median":
        return rounded_sql(f"(SELECT quantile_cont({v}, 0.5) FROM track_records)", 4)
    return rounded_sql(f"(SELECT {agg}({v}) FROM track_records)", 4)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 features with nulls and NaN filled by the column mean (4 decimals)."""
    return missing.impute(tracks(spark, tables_dir), FEATURES, "mean", _KEY)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 features with nulls and NaN filled by the interpolated median (4 decimals)."""
    return missing.impute(tracks(spark, tables_dir), FEATURES, "median", _KEY)


def _impute_sql(strategy: str) -> str:
    cols = ", ".join(f"coalesce({clean_sql(c)}, {_fill_sql(c, strategy)}) AS {c}" for c in FEATURES)
    return f"SELECT export_id, row_no, {cols} FROM track_records"


IMPUTE_MEAN_SQL = _impute_sql("mean")
IMPUTE_MEDIAN_SQL = _impute_sql("median")


def imputation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per strategy and column with nulls: cells filled, fill value, and applicability."""
    return missing.imputation_report(tracks(spark, tables_dir), FEATURES)


def missing_value_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column with nulls: count, share, drop verdict, and mean and median fills."""
    return missing.missing_value_analysis(tracks(spark, tables_dir), FEATURES)


def _missing_rows_sql(extra) -> str:
    parts = []
    for c in TRACK_COLUMN_TYPES:
        m = missing_sql(c)
        parts.append(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {m}) AS missing, "
                     f"{rounded_sql(f'100e0 * count(*) FILTER (WHERE {m}) / nullif(count(*), 0)', 4)}"
                     f" AS pct, {extra(c)} FROM track_records")
    return " UNION ALL ".join(parts)


def _mva_extra(c: str) -> str:
    if c in FEATURES:
        return f"{_fill_sql(c, 'mean')} AS mean_fill, {_fill_sql(c, 'median')} AS median_fill"
    return "NULL::DOUBLE AS mean_fill, NULL::DOUBLE AS median_fill"


MISSING_VALUE_ANALYSIS_SQL = f"""
SELECT "column", missing, pct, pct > 30e0 AS drop, mean_fill, median_fill
FROM ({_missing_rows_sql(_mva_extra)}) WHERE missing > 0
"""


def _report_sql(strategy: str) -> str:
    def extra(c: str) -> str:
        if c in FEATURES:
            return f"{_fill_sql(c, strategy)} AS fill_value, true AS applicable"
        return "NULL::DOUBLE AS fill_value, false AS applicable"
    return (f"SELECT '{strategy}' AS strategy, \"column\", missing AS n_filled, fill_value, "
            f"applicable, 'x' AS reason FROM ({_missing_rows_sql(extra)}) WHERE missing > 0")


IMPUTATION_REPORT_SQL = _report_sql("mean") + " UNION ALL " + _report_sql("median")

COLUMN_DROP_REPORT_SQL = f"""
SELECT "column", missing, pct, pct > 30e0 AS drop,
       bool_or(pct > 30e0) OVER () AS applicable, 'x' AS reason
FROM ({_missing_rows_sql(lambda c: "1 AS one")}) WHERE missing > 0
"""
