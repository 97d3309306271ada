"""The split is exact and independent of partitioning; the current-track table is the
same whatever the order or batching of the merged exports, and re-merging changes
nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from prepkit.operators import split
from prepkit.sources import snapshot


def _tracks(spark, folder):
    return spark.read.parquet(os.path.join(folder, "track_records.parquet"))


def test_split_sizes_are_exact(spark, sf001):
    df = _tracks(spark, sf001)
    n = df.count()
    s = split.train_test_split(df)
    got = dict(s.groupBy("split").count().collect())
    assert got["test"] == (3 * n + 9) // 10 and got["train"] + got["test"] == n


def test_split_does_not_depend_on_partitioning(spark, sf0001):
    df = _tracks(spark, sf0001)
    cols = ["export_id", "row_no", "split"]
    a = sorted(split.train_test_split(df).select(*cols).collect())
    b = sorted(split.train_test_split(df.repartition(7, "track_genre")).select(*cols).collect())
    c = sorted(split.train_test_split(df.coalesce(1)).select(*cols).collect())
    assert a == b == c


def test_split_test_rows_spread_over_exports(spark, sf001):
    s = split.train_test_split(_tracks(spark, sf001))
    shares = s.groupBy("export_id").agg(F.avg((F.col("split") == "test").cast("double")).alias("t"))
    assert all(0.2 < r.t < 0.4 for r in shares.collect())


def test_tiny_split_sizes(spark):
    for n in (1, 2, 3, 10, 11):
        df = spark.range(n).withColumnRenamed("id", "row_no").withColumn("export_id", F.lit(1))
        got = split.train_test_split(df).filter("split = 'test'").count()
        assert got == -(-3 * n // 10)


def _current(spark, table_dir):
    rows = snapshot.current_table(snapshot.read_current(spark, table_dir)).collect()
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_snapshot_order_and_rerun(spark, sf0001, scratch_dir):
    df = _tracks(spark, sf0001)
    exports = [r[0] for r in df.select("export_id").distinct().collect()]
    at_once = os.path.join(scratch_dir, "at_once")
    snapshot.merge_exports(spark, df, at_once)
    forward = os.path.join(scratch_dir, "forward")
    backward = os.path.join(scratch_dir, "backward")
    for e in sorted(exports):
        snapshot.merge_exports(spark, df.filter(F.col("export_id") == e), forward)
    for e in sorted(exports, reverse=True):
        snapshot.merge_exports(spark, df.filter(F.col("export_id") == e), backward)
    first = _current(spark, at_once)
    assert first == _current(spark, forward) == _current(spark, backward)
    snapshot.merge_exports(spark, df, at_once)
    assert _current(spark, at_once) == first
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))
