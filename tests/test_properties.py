"""Properties over generated tables (values made up by the generator), and plan shape."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepkit.operators import distributions as dist
from prepkit.operators import encode, profile, scale
from prepkit.operators.stats import describe_long

VALUES = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32),
                   st.integers(-5, 5).map(float))
ROWS = st.lists(st.tuples(VALUES, VALUES, VALUES), min_size=0, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "k bigint, a double, b double, c double")


@SLOW
@given(rows=ROWS)
def test_histogram_counts_sum_to_finite_count(spark, rows):
    df = _frame(spark, rows)
    h = dist.histogram(df, ["a", "b", "c"]).collect()
    for c in ("a", "b", "c"):
        finite = [r[("a", "b", "c").index(c)] for r in rows]
        finite = [v for v in finite if v is not None and math.isfinite(v)]
        got = [r.n for r in h if r.column == c]
        if len(set(finite)) >= 2:
            assert len(got) == 25 and sum(got) == len(finite)
        else:
            assert got == []


@SLOW
@given(rows=ROWS)
def test_correlation_is_symmetric_and_bounded(spark, rows):
    m = {(r.col_a, r.col_b): r.corr for r in
         profile.correlation_matrix(_frame(spark, rows), ["a", "b", "c"], 6).collect()}
    assert len(m) == 9
    for (a, b), v in m.items():
        assert m[(b, a)] == v
        assert v is None or -1.0 <= v <= 1.0


@SLOW
@given(rows=ROWS)
def test_describe_count_matches_present_values(spark, rows):
    df = _frame(spark, rows)
    counts = {r.column: r["count"] for r in profile.describe_numeric(df, ["a", "b"]).collect()}
    exact = {r.column: r for r in describe_long(df, ["a", "b"]).collect()}
    for i, c in enumerate(("a", "b")):
        present = [r[i] for r in rows if r[i] is not None and not math.isnan(r[i])]
        assert counts[c] == len(present)
        if present:
            assert exact[c]["min"] == min(present) and exact[c]["max"] == max(present)


def test_fits_ignore_test_rows(spark):
    base = [(i, float(i % 7), "g%d" % (i % 3), i % 2 == 0, "train" if i < 14 else "test")
            for i in range(20)]
    # The same train rows with different (made-up) test rows.
    other = [r if r[4] == "train" else (r[0], 1000.0 + r[0], "new", None, "test") for r in base]
    schema = "k bigint, x double, g string, t boolean, split string"
    a, b = spark.createDataFrame(base, schema), spark.createDataFrame(other, schema)
    for s in ("minmax", "standard"):
        assert scale.fit(scale.prepare(a, ["x"], ["split"]), ["x"], s) == \
            scale.fit(scale.prepare(b, ["x"], ["split"]), ["x"], s)
    ta = sorted(encode.target_mapping(a, "g", ["t"]).collect())
    tb = sorted(encode.target_mapping(b, "g", ["t"]).collect())
    assert ta == tb
    assert sorted(encode.ordinal_fit(a, "g").collect()) == sorted(encode.ordinal_fit(b, "g").collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_scan_once_and_run_in_the_jvm(spark, sf001):
    tracks = spark.read.parquet(f"{sf001}/track_records.parquet")
    few = profile.describe_numeric(tracks, ["popularity", "tempo"])
    many = profile.describe_numeric(tracks)
    for df in (few, many, profile.dataset_summary(tracks), profile.missing_totals(tracks)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert _plan(few).count("FileScan parquet") == _plan(many).count("FileScan parquet")


def test_no_window_over_whole_input(spark, sf001):
    tracks = spark.read.parquet(f"{sf001}/track_records.parquet")
    for df in (profile.describe_numeric(tracks), profile.dataset_summary(tracks),
               dist.boxplot_stats(tracks, ["tempo", "energy"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert "column" in line.split("]")[-2] or "column#" in line


def test_split_key_is_md5_of_seed_and_key(spark):
    df = spark.createDataFrame([(1, 2)], "export_id bigint, row_no bigint")
    from prepkit.operators.split import train_test_split
    got = train_test_split(df).select("shuffle_key").collect()[0][0]
    want = spark.range(1).select(F.md5(F.lit("42:1:2"))).collect()[0][0]
    assert got == want


def test_positions_match_sorted_order(spark):
    # Made-up category labels, in scrambled order, spread over several partitions.
    labels = [f"c{(i * 7919) % 1000:04d}" for i in range(1000)] + ["", "Z", "é", "a b"]
    df = spark.createDataFrame([(v,) for v in labels], "category string").repartition(5)
    got = {r.category: r["rank"] for r in encode.positions(df, ["category"]).collect()}
    want = {v: i for i, v in enumerate(sorted(labels, key=lambda s: s.encode("utf-8")))}
    assert got == want
