"""Statistics, ranks, merges and streams in the shapes that large tables bring."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from prepkit.operators import distributions, encode, profile, stats
from prepkit.plans import streams
from prepkit.sources import snapshot


def test_an_infinite_value_makes_the_mean_infinite(spark):
    df = spark.createDataFrame([(float("-inf"), 1.0), (1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "x double, y double")
    got = {r["column"]: r for r in profile.describe_numeric(df).collect()}
    assert got["x"]["mean"] == -math.inf
    assert got["y"]["mean"] == 2.5


@pytest.mark.parametrize("in_task", [1_000_000, 500])
def test_quartiles_across_the_parts_of_a_column(spark, monkeypatch, in_task):
    monkeypatch.setattr(stats, "VALUES_IN_TASK", in_task)
    values = [float((i * 7919) % 10007) for i in range(10007)] + [5.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    row = stats.describe_long(df, ["x"]).collect()[0]
    values.sort()
    for p, q in zip((0.25, 0.5, 0.75), row["q"], strict=True):
        at = p * (len(values) - 1)
        low = values[int(at)]
        assert q == pytest.approx(low + (values[min(int(at) + 1, len(values) - 1)] - low) * (at % 1))


def test_binned_density_follows_the_exact_one_past_an_extreme_value(spark):
    df = spark.range(4000).select(F.when(F.col("id") == 0, 1e9).otherwise(F.rand(3) * 100).alias("x"))
    exact = {r.i: r.density for r in distributions.kde_curve(df, ["x"]).collect()}
    binned = {r.i: r.density for r in distributions.binned_kde_curve(df, ["x"]).collect()}
    assert max(abs(exact[i] - binned[i]) for i in exact) <= 0.01 * max(exact.values())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_have_no_gaps_or_repeats(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        labels = spark.range(60_000).select(F.md5(F.col("id").cast("string")).alias("label"))
        ranks = encode.positions(labels, ["label"]).agg(
            F.min("rank"), F.max("rank"), F.count_distinct("rank")).collect()[0]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranks) == (0, 59_999, 60_000)


def test_an_export_merged_in_parts_equals_a_single_merge(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    early, late = rows.where("row_no % 3 = 0"), rows.where("row_no % 3 <> 0 or row_no is null")
    tables = []
    for name, parts in (("once", [rows]), ("parts", [early, late]), ("again", [late, early, early])):
        for part in parts:
            snapshot.merge_exports(spark, part, f"{scratch_dir}/{name}")
        tables.append(snapshot.current_table(snapshot.read_current(spark, f"{scratch_dir}/{name}")))
    for other in tables[1:]:
        assert tables[0].exceptAll(other).count() == other.exceptAll(tables[0]).count() == 0


def test_streams_read_a_table_of_part_files(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    rows.repartition(3).write.parquet(f"{scratch_dir}/track_records.parquet")
    assert {r.n_rows for r in streams.stream_missing_counts(spark, scratch_dir).collect()} == {rows.count()}
    # More files arrive between two runs.
    rows.limit(10).write.mode("append").parquet(f"{scratch_dir}/track_records.parquet")
    assert {r.n_rows for r in streams.stream_missing_counts(spark, scratch_dir).collect()} == {rows.count() + 10}
