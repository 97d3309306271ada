"""Approximate answers stay within their stated bounds of the exact ones; the CSV scan
names, nulls and types columns like the usual reader."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from prepkit.config import FEATURES
from prepkit.operators import approx, profile
from prepkit.sources.csv_files import csv_scan, write_csv


@pytest.fixture(scope="module")
def tracks(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "track_records.parquet"))


@pytest.fixture(scope="module")
def local(data_root):
    return pq.read_table(os.path.join(data_root, "sf0.01", "track_records.parquet")).to_pandas()


def test_distinct_within_five_percent(tracks):
    exact = dict(profile.distinct_counts(tracks).collect())
    got = dict(approx.approx_distinct_counts(tracks).collect())
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n and (n != 0 or got[c] == 0)


def test_quantile_ranks(tracks, local):
    for r in approx.approx_quantiles(tracks, FEATURES).collect():
        v = np.sort(local[r.column].astype(float).dropna().to_numpy())
        n = len(v)
        for p, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = np.nonzero(v == x)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.001 * n + 1


def test_outlier_counts_follow_reported_quartiles(tracks, local):
    for r in approx.approx_iqr_outlier_counts(tracks, ["row_no", *FEATURES]).collect():
        v = local[r.column].astype(float).dropna().to_numpy()
        iqr = r.q3 - r.q1
        assert r.n_outliers == int(((v < r.q1 - 1.5 * iqr) | (v > r.q3 + 1.5 * iqr)).sum())


def test_top_values(tracks, local):
    got = {r.value: r.n_approx for r in approx.approx_top_values(tracks, "track_genre", 20).collect()}
    counts = local["track_genre"].fillna("Unknown").value_counts()
    n = len(local)
    assert len(got) == min(20, len(counts))
    assert all(abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
    c20 = counts.sort_values(ascending=False).iloc[19]
    assert set(counts[counts > c20 + 0.002 * n].index) <= set(got)


def test_top_values_bound_with_tiny_capacity(spark):
    # Many distinct values against four counters: counts may only be low, by <= n / 5.
    rows = [("hot",)] * 500 + [(f"v{i}",) for i in range(300)] + [("warm",)] * 120
    df = spark.createDataFrame(rows, "g string").repartition(3)
    got = {r.value: r.n_approx for r in approx.approx_top_values(df, "g", 2, capacity=4).collect()}
    assert "hot" in got and 500 - len(rows) / 5 <= got["hot"] <= 500


def test_csv_scan_reader_conventions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "w") as f:
        f.write(',a,b,c,d,e,a, f\n0,1,True,True,"N/A",x,1,1\n1,,False,,None,"q ""z"", y",2,2\n\n'
                '2,3,True,False,z,x,3,3\n')
    df = csv_scan(spark, path)
    assert df.columns == ["Unnamed: 0", "a", "b", "c", "d", "e", "a.1", " f"]
    rows = df.orderBy("Unnamed: 0").collect()
    assert [r.d for r in rows] == [None, None, "z"]
    assert rows[1].e == 'q "z", y' and rows[1].a is None
    assert dict(df.dtypes)["b"] == "boolean" and dict(df.dtypes)["a"] == "bigint"
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, path + ".missing")


def test_csv_round_trip(spark, scratch_dir):
    texts = ['a,b', '"', 'q "z"', "\\", 'end\\', "x\ny", "x\r\ny", "\r", "\n", " pad ", " NA ", "na", "007", "#c",
             "\t", "'", "é漢😀", ",", '\\"', " "]
    rows = [(t, i, i / 7, i % 2 == 0) for i, t in enumerate(texts)]
    rows += [(t, 1, math.inf, None) for t in ("", "NA", "null", "-nan")] + [(None, None, -math.inf, True), (None,) * 4]
    df = spark.createDataFrame(rows, "t string, ` ` bigint, d double, b boolean").repartition(3)
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path, file_rows=4)
    got = csv_scan(spark, path, multi_line=True, types=dict(df.dtypes))
    assert got.dtypes == df.dtypes
    want = [(None if r[0] in ("", "NA", "null", "-nan") else r[0], *r[1:]) for r in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_infinite_mean_is_reported(spark):
    df = spark.createDataFrame([(1.0,), (math.inf,)], "v double")
    r = profile.describe_numeric(df).collect()[0]
    assert r.mean == math.inf and r.max == math.inf
