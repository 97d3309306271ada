"""Streaming jobs over the track table read as a stream of arriving files.

Each job runs its stream until the input present now is consumed, then returns the
target or result table. Progress and state live in a checkpoint folder under the
session's shared folder, so a re-run resumes from there and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.plans.sqltext import missing_sql
from prepkit.plans.tables import TRACK_COLUMN_TYPES, TRACK_TABLE, output_dir, table_path
from prepkit.sources import versioned
from prepkit.streaming import tracks as st

def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track table as a stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, TRACK_TABLE)
    if versioned.is_folder(spark, path):
        return st.read_stream(spark, path)
    return st.read_stream(spark, tables_dir, f"{TRACK_TABLE}.parquet")


def _result(spark: SparkSession, out: str) -> DataFrame:
    df = st.read_result(spark, f"{out}/result")
    if df is None:
        raise RuntimeError(f"the stream checkpoint at {out}/checkpoint has no committed result")
    return df


def stream_ingest_track_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track rows loaded into a target table as they arrive, repeated deliveries dropped."""
    out = output_dir(spark, "stream_ingest_track_records", tables_dir)
    st.ingest_stream(_stream(spark, tables_dir), f"{out}/target", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/target")


def stream_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running null counts per column over arriving rows."""
    out = output_dir(spark, "stream_missing_counts", tables_dir)
    st.missing_counts_stream(_stream(spark, tables_dir), f"{out}/result", f"{out}/checkpoint")
    return _result(spark, out)


def stream_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running genre counts over arriving rows, each delivered row counted once."""
    out = output_dir(spark, "stream_genre_counts", tables_dir)
    st.category_counts_stream(_stream(spark, tables_dir), f"{out}/result", f"{out}/checkpoint")
    return _result(spark, out)


def stream_daily_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export day: on-time rows, late rows and mean popularity of on-time rows."""
    out = output_dir(spark, "stream_daily_export_counts", tables_dir)
    st.daily_counts_stream(_stream(spark, tables_dir), f"{out}/result", f"{out}/checkpoint")
    return _result(spark, out)


STREAM_INGEST_TRACK_RECORDS_SQL = "SELECT DISTINCT ON (export_id, row_no) * FROM track_records"

STREAM_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE {missing_sql(c)}) "
    f"AS missing FROM track_records" for c in TRACK_COLUMN_TYPES)

STREAM_GENRE_COUNTS_SQL = f"""
SELECT coalesce(track_genre, 'Unknown') AS value, count(*) AS n
FROM ({STREAM_INGEST_TRACK_RECORDS_SQL}) GROUP BY 1
"""

STREAM_DAILY_EXPORT_COUNTS_SQL = f"""
SELECT CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       avg(popularity) FILTER (WHERE NOT late) AS avg_popularity
FROM (SELECT *, loaded_at > exported_at + INTERVAL 72 HOUR AS late
      FROM ({STREAM_INGEST_TRACK_RECORDS_SQL})) GROUP BY 1
"""
