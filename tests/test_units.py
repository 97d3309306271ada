"""Golden values on a ten-row table built here (values are made up for the test), and
edge cases of rounding, coercion, duplicates and degenerate tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from prepkit.operators import distributions as dist
from prepkit.operators import encode, missing, outliers, profile, scale
from prepkit.operators.columns import coerce_numeric, lookup_default, round_values, strip_headers

TINY = [
    (0, 1.0, 2.0, 5.0, None, None, "rock", True, "train"),
    (1, 2.0, 4.0, 5.0, None, None, "pop", False, "train"),
    (2, 3.0, 6.0, 5.0, None, None, "rock", True, "train"),
    (3, 4.0, 8.0, 5.0, None, 1.0, None, True, "train"),
    (4, 5.0, 10.0, 5.0, 1.0, 1.0, "jazz", None, "train"),
    (5, 6.0, 12.0, 5.0, 2.0, 1.0, "pop", True, "train"),
    (6, 7.0, 14.0, 5.0, 3.0, 1.0, "rock", True, "train"),
    (7, 8.0, None, 5.0, 4.0, 1.0, "folk", False, "test"),
    (8, 100.0, 0.0, 5.0, 5.0, 1.0, None, False, "test"),
    (9, None, 20.0, 5.0, 6.0, 2.0, "pop", True, "test"),
]
SCHEMA = ("row_id bigint, x double, y double, c double, sparse double, edge double, "
          "genre string, flag boolean, split string")


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, SCHEMA)


@pytest.fixture(scope="module")
def tiny_table(tiny):
    return tiny.drop("split")


def r4(v):
    return None if v is None else round(v, 4)


def test_missing_totals_and_row_drop(tiny_table):
    t = profile.missing_totals(tiny_table).collect()[0]
    assert (t.total_rows, t.total_missing_cells, t.rows_with_missing) == (10, 12, 8)
    r = missing.row_drop_report(tiny_table).collect()[0]
    assert (r.rows_before, r.rows_after, r.rows_dropped, r.applicable) == (10, 2, 8, False)
    assert missing.drop_null_rows(tiny_table).count() == 2


def test_column_drop_threshold_is_strict(tiny_table):
    rows = {r.column: r for r in missing.column_drop_report(tiny_table).collect()}
    assert rows["sparse"].drop and rows["sparse"].pct == 40.0
    assert not rows["edge"].drop and rows["edge"].pct == 30.0
    assert all(r.applicable for r in rows.values())
    assert "sparse" not in missing.drop_sparse_columns(tiny_table).columns
    assert "edge" in missing.drop_sparse_columns(tiny_table).columns


def test_describe_numeric_x(tiny_table):
    r = {d.column: d for d in profile.describe_numeric(tiny_table, ["x"], digits=4).collect()}["x"]
    assert (r["count"], r["mean"], r["std"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (
        9, 15.1111, 31.9157, 1.0, 3.0, 5.0, 7.0, 100.0)


def test_describe_categorical_tie_goes_to_smaller(tiny_table):
    r = profile.describe_categorical(tiny_table, ["genre"]).collect()[0]
    assert (r["count"], r.n_unique, r.top, r.freq) == (8, 4, "pop", 3)


def test_correlation(tiny_table):
    m = {(r.col_a, r.col_b): r.corr for r in
         profile.correlation_matrix(tiny_table, ["x", "y", "c"], digits=4).collect()}
    assert m[("x", "y")] == -0.5283 and m[("y", "x")] == -0.5283
    assert m[("x", "x")] == 1.0
    assert all(m[(a, "c")] is None for a in ("x", "y", "c"))


def test_flag_counts(tiny_table):
    got = {r.label: r.n for r in profile.flag_counts(tiny_table, "flag").collect()}
    assert got == {"True": 6, "False": 3, "Unknown": 1}


def test_iqr_fences_and_clip(tiny_table):
    b = {r.column: r for r in outliers.iqr_bounds(tiny_table, ["x", "edge"]).collect()}
    assert (b["x"].lower, b["x"].upper) == (-3.0, 13.0)
    counts = {r.column: r.n_outliers for r in outliers.iqr_outlier_counts(tiny_table, ["x", "edge"]).collect()}
    assert counts == {"x": 1, "edge": 1}
    clipped = {r.row_id: r.x_clipped for r in outliers.iqr_clip(tiny_table, "x").collect()}
    assert clipped[8] == 13.0 and clipped[9] is None and clipped[0] == 1.0


def test_histogram_bins(tiny_table):
    h = dist.histogram(tiny_table, ["x", "c"]).collect()
    assert {r.column for r in h} == {"x"}
    by_bin = {r.bin: r for r in h}
    assert len(by_bin) == 25 and sum(r.n for r in h) == 9
    assert (by_bin[0].n, by_bin[1].n, by_bin[24].n) == (4, 4, 1)
    assert abs((by_bin[0].hi - by_bin[0].lo) - 3.96) < 1e-12 and by_bin[24].hi == 100.0


def test_density_curve_first_point(tiny_table):
    k = {r.i: r for r in dist.kde_curve(tiny_table, ["x"]).collect()}
    assert len(k) == 200
    assert r4(k[0].density) == 0.0169 and r4(k[0].scaled) == 0.6021
    stats = dist.finite_stats(tiny_table, ["x"])["x"]
    assert r4(stats["std"] * 9 ** -0.2) == 20.5663


def test_boxplot(tiny_table):
    b = dist.boxplot_stats(tiny_table, ["x"]).collect()[0]
    assert (b.whisker_lo, b.whisker_hi, b.n_fliers) == (1.0, 8.0, 1)
    f = dist.boxplot_fliers(tiny_table, ["x"]).collect()
    assert [(r.value, r.n) for r in f] == [(100.0, 1)]


def test_fills(tiny_table):
    assert missing.fill_values(tiny_table, ["x"], "mean") == {"x": 15.1111}
    assert missing.fill_values(tiny_table, ["x"], "median") == {"x": 5.0}
    filled = {r.row_id: r.x for r in missing.impute(tiny_table, ["x"], "median", ["row_id"]).collect()}
    assert filled[9] == 5.0 and filled[8] == 100.0


def _with_order(tiny):
    # The first-appearance order of this fixture is its row order.
    return tiny.withColumn("shuffle_key", F.lpad(F.col("row_id").cast("string"), 4, "0"))


def test_encoders(tiny):
    oh = {r.row_id: r for r in encode.one_hot_encode(tiny, "genre", ["row_id"]).collect()}
    assert oh[0].n_features == 4 and oh[7].n_hot == 0 and oh[7].hot_feature is None
    assert oh[8].hot_feature == "genre_Missing"
    od = {r.row_id: r.genre_ordinal for r in encode.ordinal_encode(tiny, "genre", ["row_id"]).collect()}
    assert (od[7], od[8], od[9]) == (-1.0, 0.0, 2.0)
    tm = {(r.target, r.category): r.mean for r in encode.target_mapping(tiny, "genre", ["flag"]).collect()}
    assert tm[("flag", "rock")] == 1.0 and tm[("flag", "pop")] == 0.5 and tm[("flag", "jazz")] is None
    te = {r.row_id: r.genre_target_flag for r in encode.target_encode(tiny, "genre", ["flag"], ["row_id"]).collect()}
    assert r4(te[4]) == 0.8333 and r4(te[7]) == 0.8333 and r4(te[8]) == 0.8333 and te[0] == 1.0
    ordered = _with_order(tiny)
    vocab = {r.category: r.id for r in encode.embedding_vocab(ordered, "genre").collect()}
    assert vocab == {"rock": 0, "pop": 1, "Missing": 2, "jazz": 3}
    ids = {r.row_id: r.genre_embedding_id for r in encode.embedding_ids(ordered, "genre", ["row_id"]).collect()}
    assert (ids[7], ids[8], ids[9]) == (-1, 2, 1)


def test_scalers(tiny):
    mm = {r.row_id: r for r in scale.scale(tiny, ["x", "c"], "minmax", ["row_id"]).collect()}
    assert (mm[7].x, mm[8].x, mm[9].x) == (1.1667, 16.5, -0.1667) and mm[3].c == 0.0
    st = {r.row_id: r for r in scale.scale(tiny, ["x", "c"], "standard", ["row_id"]).collect()}
    assert (st[7].x, st[8].x, st[9].x) == (2.0, 48.0, -2.0) and st[3].c == 0.0


def test_scaler_rejects_infinity(spark):
    df = spark.createDataFrame([(1, float("inf"), "train"), (2, 1.0, "test")], "k int, v double, split string")
    with pytest.raises(Exception):
        scale.scale(df, ["v"], "minmax", ["k"]).collect()


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(v,) for v in (0.125, 0.285, 1.005, 2.675, 8.345)], "v double")
    got = [r.v for r in round_values(df, ["v"], 2).collect()]
    assert got == [0.12, 0.28, 1.0, 2.68, 8.35]


def test_numeric_coercion(spark):
    ok = ["1", " 2 ", "1e3", "inf", "-Infinity"]
    bad = ["abc", "", "True", "1,000", "1d", "1f", "0x10", "0x1p3", "nan"]
    df = spark.createDataFrame([(s,) for s in ok + bad], "s string")
    got = [r.s for r in coerce_numeric(df, ["s"]).collect()]
    assert got[:5] == [1.0, 2.0, 1000.0, math.inf, -math.inf]
    assert got[5:] == [None] * len(bad)


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "x")] * 3 + [(None, None)] * 2, "a int, b string")
    assert profile.duplicate_rows(df).collect()[0][0] == 3


def test_correlation_skips_infinite_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 9.0), (math.inf, 1.0)],
                               "a double, b double")
    m = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(df, ["a", "b"], 4).collect()}
    assert m[("a", "b")] == 0.9986


def test_row_drop_boundary_is_strict(spark):
    df = spark.createDataFrame([(i, None if i == 0 else 1.0) for i in range(20)], "k int, v double")
    r = missing.row_drop_report(df).collect()[0]
    assert r.pct_dropped == 5.0 and r.applicable is False


@pytest.mark.parametrize("rows", [[], [(1, 1.0, "a", None)]])
def test_degenerate_tables(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v double, s string, empty double")
    profile.dataset_summary(df).collect()
    d = {r.column: r for r in profile.describe_numeric(df).collect()}
    assert d["empty"]["count"] == 0 and d["empty"].mean is None
    profile.describe_categorical(df).collect()
    profile.correlation_matrix(df, ["k", "v", "empty"]).collect()
    outliers.iqr_outlier_counts(df, ["v", "empty"]).collect()
    dist.histogram(df, ["v", "empty"]).collect()
    missing.missing_value_analysis(df, ["v", "empty"]).collect()
    t = profile.missing_totals(df).collect()[0]
    assert t.total_rows == len(rows)


def test_no_text_or_numeric_column(spark):
    only_num = spark.createDataFrame([(1,)], "k bigint")
    only_text = spark.createDataFrame([("a",)], "s string")
    assert profile.describe_categorical(only_num).count() == 0
    assert profile.describe_numeric(only_text).count() == 0


def test_headers_and_lookup(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "` k ` int, g string")
    assert strip_headers(df).columns == ["k", "g"]
    mapping = spark.createDataFrame([("a", 1.5)], "g string, m double")
    got = {r.g: r.m for r in lookup_default(df, mapping, "g", "m", -1.0).collect()}
    assert got == {"a": 1.5, None: -1.0, "z": -1.0}
