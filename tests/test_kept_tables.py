"""Jobs that keep tables between runs: loading rows in parts, late or twice gives the same tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.operators import entities, fitted, predict
from prepkit.plans.entities import POPULARITY
from prepkit.sources import export_files, history, summaries, versioned, vocabulary


@pytest.fixture(scope="module")
def tracks(spark, data_root):
    return versioned.written(spark.read.parquet(os.path.join(data_root, "sf0.001", "track_records.parquet")).repartition(4))


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_versions_loaded_late_or_twice_take_their_place(spark, scratch_dir):
    rows = [(e, n, f"2024-01-{e:02} 00:00:00", f"t{n % 4}" if n else None, None if n % 3 else "g", 10 * e + n)
            for e in range(1, 7) for n in range(9)]
    table = spark.createDataFrame(rows, "export_id int, row_no int, at string, track_id string, track_genre string, "
                                        "popularity int").withColumn("exported_at", F.to_timestamp("at"))
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    history.merge(spark, table, whole, buckets=8)
    for part in ("export_id in (2, 6)", "export_id = 4", "export_id <= 4", "export_id in (1, 3, 5)"):
        history.merge(spark, table.where(part), parts, buckets=8)
    got = history.read(spark, parts)
    assert _same(got, history.read(spark, whole).select(got.columns))
    assert got.count() == 48 and got.where("is_current").count() == got.select("track_id", "track_genre").distinct().count()
    assert history.merge(spark, table, parts) == 0
    late = table.where("export_id = 3 and row_no = 4").withColumn("export_id", F.lit(9))
    assert history.merge(spark, late, parts) == 1


def test_new_rows_never_change_what_others_get(spark, tracks):
    past, new = tracks.where("export_id % 2 = 0 or row_no % 5 > 0"), tracks.where("row_no % 5 = 0")
    fit = {name: versioned.written(table) for name, table in fitted.fit(past).items()}
    keep = ("export_id", "row_no")
    assert _same(fitted.apply(new.where("row_no < 300"), fit, keep), fitted.apply(new, fit, keep).where("row_no < 300"))
    odd = new.limit(1).withColumns({"track_genre": F.lit("never seen"), "energy": F.lit(None).cast("double")})
    row = fitted.apply(odd, fit, keep).first()
    overall = {r.target: r["mean"] for r in fit["overall"].collect()}
    assert row.track_genre_ordinal == -1 and row.track_genre_target_mode == overall["mode"]


def test_ids_stay_when_new_categories_arrive(spark, tracks, scratch_dir):
    middle = tracks.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.4)")).first()[0]
    early = tracks.where(F.unix_micros("loaded_at") <= middle)
    first = versioned.written(vocabulary.extend(spark, early, "track_genre", f"{scratch_dir}/parts"))
    both = vocabulary.extend(spark, tracks, "track_genre", f"{scratch_dir}/parts")
    assert first.exceptAll(both).isEmpty() and both.count() > first.count()
    assert _same(both, vocabulary.extend(spark, tracks, "track_genre", f"{scratch_dir}/whole"))
    assert len(versioned.committed_versions(spark, f"{scratch_dir}/whole")) == 1
    vocabulary.extend(spark, early, "track_genre", f"{scratch_dir}/whole")
    assert len(versioned.committed_versions(spark, f"{scratch_dir}/whole")) == 1


def test_only_changed_exports_are_summarised_again(spark, tracks, scratch_dir):
    columns = ("track_genre", "tempo", "energy")
    exports = [r[0] for r in tracks.select("export_id").distinct().orderBy("export_id").collect()]
    part = tracks.where((F.col("export_id") != exports[-1]) & ((F.col("export_id") != exports[0]) | (F.col("row_no") < 50)))
    summaries.update(spark, part, scratch_dir, columns, columns[1:])
    assert summaries.update(spark, tracks, scratch_dir, columns, columns[1:]) == min(2, len(exports))
    assert summaries.update(spark, tracks, scratch_dir, columns, columns[1:]) == 0
    found = summaries.monthly_profile(versioned.read_part(spark, scratch_dir, "summaries"))
    last = {r.column: r for r in found.orderBy("month").collect()}
    for name in columns:
        known = tracks.select(name).toPandas()[name].dropna()
        row = last[name]
        assert (row.n_rows, row.missing) == (tracks.count(), tracks.count() - len(known))
        assert abs(row.n_unique_approx - known.nunique()) <= 0.05 * known.nunique()
        if name != "track_genre":
            ranks = np.searchsorted(np.sort(known), [row.p25, row.p50, row.p75])
            assert np.all(np.abs(ranks - np.array([0.25, 0.5, 0.75]) * len(known)) <= 2 + 0.01 * len(known))


def test_gaps_get_the_newest_known_value(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1, "t", 1, nan, None), (2, 1, "t", 2, 0.5, None), (3, 1, "t", 3, None, 7), (4, 1, "t", 3, inf, nan),
            (5, 1, None, 3, nan, 1.0), (6, 1, "u", 1, nan, 2.0)]
    df = spark.createDataFrame([(*r[:4], r[4], None if r[5] is None else float(r[5])) for r in rows],
                               "export_id int, row_no int, track_id string, exported_at int, key double, x double")
    got = {r.export_id: tuple(r)[1:] for r in entities.backfill(df, "track_id", ("key", "x"), ("export_id",)).collect()}
    assert got == {1: (inf, 7.0, 2), 2: (0.5, 7.0, 1), 3: (inf, 7.0, 1), 4: (inf, 7.0, 1), 5: (None, 1.0, 0), 6: (None, 2.0, 0)}


def test_names_in_joint_cells(spark):
    rows = [(1, 1, "B; A;;A ", "x", 4), (1, 1, "B; A;;A ", "x", 4), (1, 2, "A;B", "x", None), (1, 3, " ; ", "y", 1),
            (1, 4, None, "y", 1), (1, 5, "C", None, None)]
    df = spark.createDataFrame([(*r, "g") for r in rows], "export_id int, row_no int, artists string, track_id string, "
                                                          "popularity int, track_genre string")
    got = {tuple(r) for r in entities.name_profile(df).collect()}
    assert got == {("A", 2, 1, 1, 1, 4.0), ("B", 2, 1, 1, 1, 4.0), ("C", 1, 0, 1, 0, None)}


def test_predictions_ignore_test_labels_and_beat_the_mean(spark, tracks):
    rows = tracks.withColumn("split", F.when(F.xxhash64("export_id", "row_no") % 3 == 0, "test").otherwise("train"))
    other = rows.withColumn("popularity", F.when(F.col("split") == "train", F.col("popularity")))
    scored = predict.predict(rows, predict.fit(rows, POPULARITY), POPULARITY, "p")
    blind = predict.predict(other, predict.fit(other, POPULARITY), POPULARITY, "p")
    key = ("export_id", "row_no", F.round("p", 6).alias("p"))
    assert _same(scored.select(*key), blind.select(*key))
    assert scored.where("p is null or isnan(p)").isEmpty()
    found = {r.split: r for r in predict.errors(scored, "popularity", "p").collect()}
    spread = rows.where("split = 'test'").agg(F.stddev_pop("popularity")).first()[0]
    assert found["test"].rmse < 0.9 * spread
    none = rows.withColumn("popularity", F.lit(None).cast("bigint"))
    assert predict.predict(none, predict.fit(none, POPULARITY), POPULARITY, "p").where("p <> 0").isEmpty()


def test_train_rows_meet_each_table_of_means_once(spark, tracks, monkeypatch):
    plans = []

    def written(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return versioned.written(df)

    monkeypatch.setattr(predict, "written", written)
    predict.fit(tracks.withColumn("split", F.lit("train")), POPULARITY)
    assert max(p.count("Join LeftOuter") for p in plans) == len(POPULARITY.groups)


def test_typed_rows_take_precedence_over_raw_ones(spark):
    header = ",".join(["", *[f"c{i}" for i in range(20)]])
    lines = spark.createDataFrame(
        [(e, n, header if n == 1 else f"{n}," + "," * 19 + "pop") for e in (1, 2) for n in (1, 2, 3)] + [(2, 4, "cut,short")],
        "export_id long, line_no long, line string")
    typed = export_files.typed_rows(lines.where("export_id = 1 and line_no < 3")).drop("line_no")
    exports = spark.createDataFrame([(1, "feed", 5)], "export_id long, source string, exported_at int")
    got = export_files.combined(typed.unionByName(typed), lines, exports).select("export_id", "origin", "source", "row_no", "track_genre")
    assert sorted(map(tuple, got.collect())) == [(1, "typed", "feed", 2, "pop"), (2, "raw", None, 2, "pop"), (2, "raw", None, 3, "pop")]


def test_recordings_under_several_ids(spark):
    rows = [("b", "X;Y", "Song  One", 1000), ("a", " y ; x;x", "song one ", 3000), ("c", "X;Y", "Song One", 5001), ("d", "X", "Song One", 1000),
            ("e", None, "Song One", 1000), ("f", "X", " ", 1000), ("g", " ;", "Song One", 1000), (None, "X;Y", "Song One", 4000),
            ("h", "X", "Song One", None), ("c", "Z", "Other", 1), ("i", "z", "OTHER", 1), ("j", "X", "Song One", 3001)]
    df = spark.createDataFrame(rows * 2, "track_id string, artists string, track_name string, duration_ms long")
    got = {r.track_id: (r.recording_id, r.n_track_ids) for r in entities.same_recordings(df).collect()}
    assert got == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 2), "i": ("c", 2), **{k: (k, 1) for k in "defghj"}}
