"""Reading corpus tables, and written tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.sources.versioned import written

__all__ = ["read", "written"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
