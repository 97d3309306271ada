"""Tables published as numbered versions: ``<table_dir>/v=<k>/<part>``.

A run writes every part of a new version, then a commit marker; readers take the newest
committed version. A newer run therefore replaces what readers see without removing
the files an earlier run or an earlier DataFrame still reads, and a run that stops half
way leaves the previous version current. Works on any Hadoop file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def shared_folder(spark: SparkSession) -> str:
    """The folder for written tables that all machines see: ``spark.checkpoint.dir``, else the warehouse folder.

    On a cluster, a warehouse on the local disk is an error: each executor would write to its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if folder.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """Writes the rows once to the cluster's shared folder and reads them back.

    What follows sees the same rows however often it reads them, also after an executor is
    lost. The folder is that of :func:`shared_folder`.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/prepkit-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers with a commit marker, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/v={versions[-1]}" if versions else None


def publish(spark: SparkSession, table_dir: str, parts: Mapping[str, DataFrame],
            partition_by: Mapping[str, Sequence[str]] | None = None,
            version: int | None = None) -> str:
    """Writes ``parts`` as the next version (or ``version``) and commits it."""
    if version is None:
        versions = committed_versions(spark, table_dir)
        version = versions[-1] + 1 if versions else 0
    target = f"{table_dir}/v={version}"
    for name, df in parts.items():
        w = df.write.mode("overwrite")
        cols = (partition_by or {}).get(name)
        if cols:
            w = w.partitionBy(*cols)
        w.parquet(f"{target}/{name}")
    fs, _, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(target, COMMIT_MARKER), True).close()
    return target


def read_part(spark: SparkSession, table_dir: str, part: str) -> DataFrame | None:
    """One part of the newest committed version."""
    path = latest(spark, table_dir)
    return spark.read.parquet(f"{path}/{part}") if path else None
