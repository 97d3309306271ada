"""The chart report and the full preparation run: outputs are whole, consistent with
the single-purpose jobs, and written tables are published as committed versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from prepkit.config import FEATURES
from prepkit.operators import distributions as dist
from prepkit.operators import profile, stats
from prepkit.plans import charts, cleaning, features, pipelines
from prepkit.plans.tables import output_dir
from prepkit.sources import versioned


def test_chart_data_sets_follow_the_manifest(spark, sf0001):
    manifest = charts.chart_manifest(spark, sf0001).collect()
    ids = [r.chart_id for r in sorted(manifest, key=lambda r: r.position)]
    assert ids[0] == "hist_popularity" and "correlation_heatmap" in ids
    root = output_dir(spark, "chart_manifest", sf0001)
    first = versioned.latest(spark, root)
    folders = {p.split("=", 1)[1] for p in os.listdir(f"{first}/charts".replace("file:", ""))
               if p.startswith("chart_id=")}
    assert folders == set(ids)
    charts.chart_manifest(spark, sf0001)
    second = versioned.latest(spark, root)
    assert second != first and os.path.isdir(first.replace("file:", ""))


def test_report_series_cover_every_chart(spark, sf0001):
    series = charts.eda_report(spark, sf0001)
    got = {r.chart_id for r in series.select("chart_id").distinct().collect()}
    df = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    want = {c for _, c, _ in dist.chart_manifest(df, FEATURES)}
    assert got == want | {"table_figures"}
    figures = {(r.series, r.label): r.y for r in series.filter("kind = 'table' or series = 'all'").collect()}
    assert figures["shape", "n_rows"] == df.count()
    assert figures["missing", "track_genre"] == df.filter("track_genre is null").count()
    genres = {r.track_genre: r["count"] for r in df.fillna("Unknown", ["track_genre"]).groupBy("track_genre").count().collect()}
    assert {label: n for (kind, label), n in figures.items() if kind == "all"} == genres
    n_scatter = series.filter(F.col("kind") == "scatter").count()
    assert n_scatter == dist.scatter_pairs(df, (("danceability", "popularity"),
                                                ("energy", "popularity"))).count()


def test_the_report_counts_values_once(spark, sf0001, monkeypatch):
    calls = []

    def counted(*args, **options):
        calls.append(args)
        return stats.value_counts_long(*args, **options)

    for module in (charts, dist):
        monkeypatch.setattr(module, "value_counts_long", counted, raising=False)
    df = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    series = charts.eda_series(df)
    assert len(calls) == 1
    fliers = series.where("series = 'flier'").select(F.substring("chart_id", 5, 99), "x", F.col("y").cast("long"))
    assert sorted(fliers.collect()) == sorted(dist.boxplot_fliers(df, FEATURES).collect())


def test_prepared_rows_match_single_jobs(spark, sf0001):
    prepared = pipelines.preprocess_tracks(spark, sf0001)
    raw = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    assert prepared.count() == raw.count()
    n_test = prepared.filter("split = 'test'").count()
    assert n_test == -(-3 * raw.count() // 10)
    single = features.minmax_scale(spark, sf0001).select(
        "export_id", "row_no", "split", *[F.col(f).alias(f"minmax_{f}") for f in FEATURES])
    cols = ["export_id", "row_no", "split", *[f"minmax_{f}" for f in FEATURES]]
    assert prepared.select(*cols).exceptAll(single).count() == 0
    enc = features.target_encode(spark, sf0001)
    assert prepared.select("export_id", "row_no", "split", "track_genre_target_explicit",
                           "track_genre_target_mode").exceptAll(enc).count() == 0


def test_pipeline_tables(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    out = pipelines.preprocessing_pipeline(raw)
    assert {"prepared", "outliers", "clip_report", "split_summary", "target_mapping",
            "embedding_vocab", "scaled_stats", "missing_analysis", "ordinal_mapping"} <= set(out)
    assert out["scaled_stats"].count() == 2 * 2 * len(FEATURES)
    assert out["clip_report"].count() == 1


def test_every_table_of_a_run_is_published(spark, sf0001):
    prepared = pipelines.preprocess_tracks(spark, sf0001)
    folder = output_dir(spark, "preprocess_tracks", sf0001)
    assert versioned.read_part(spark, f"{folder}/prepared", "rows").count() == prepared.count()
    tables = {name: versioned.read_part(spark, f"{folder}/reports", name) for name in (
        "shape", "outliers", "outlier_summary", "clip_report", "split_summary", "ordinal_mapping", "target_mapping",
        "embedding_vocab", "scaled_stats", "missing_analysis")}
    for name, job in (("outliers", cleaning.iqr_outlier_counts), ("outlier_summary", cleaning.iqr_outlier_summary),
                      ("clip_report", cleaning.iqr_clip_report), ("missing_analysis", cleaning.missing_value_analysis),
                      ("scaled_stats", features.scaled_stats), ("target_mapping", features.target_mapping)):
        alone = job(spark, sf0001)
        assert tables[name].select(alone.columns).exceptAll(alone).isEmpty() and tables[name].count() == alone.count()


def test_previews_show_the_first_rows_after_each_step(spark, sf0001):
    shown = pipelines.preparation_previews(spark, sf0001).collect()
    raw = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    first = raw.orderBy("export_id", "row_no").limit(10).collect()
    assert {r.step for r in shown} == {"loaded", "clipped", "encoded", "scaled"}
    assert [(r.export_id, r.row_no) for r in sorted(
        (r for r in shown if r.column == "track_id"), key=lambda r: r.position)] == [(r.export_id, r.row_no) for r in first]


def test_preview_puts_missing_keys_last(spark):
    df = spark.createDataFrame([(None, 1, "a"), (2, None, "b"), (2, 5, "c"), (1, 9, "d")], "export_id int, row_no int, v string")
    assert [r.v for r in profile.preview(df, 3).collect()] == ["d", "c", "b"]
