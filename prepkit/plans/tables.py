"""Reading the catalogue tables, and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from prepkit.config import FILE_COLUMN_TYPES
from prepkit.sources.versioned import shared_folder

TRACK_TABLE = "track_records"
EXPORTS_TABLE = "track_exports"
LINES_TABLE = "export_lines"

# Columns of the typed track table, in table order, with their Spark types.
TRACK_COLUMN_TYPES = dict(FILE_COLUMN_TYPES, export_id="bigint", exported_at="timestamp",
                          loaded_at="timestamp")
TRACK_COLUMNS = tuple(TRACK_COLUMN_TYPES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One catalogue table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRACK_TABLE)


# Storage layout of the jobs' written tables; a new layout gets a new folder, so state
# written in an older layout is never read as if it were current.
LAYOUT = "jobs-v3"


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder for one job's written tables over one input folder."""
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/prepkit/{LAYOUT}/{job}/{tag}"
