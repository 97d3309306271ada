"""Streaming jobs resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from prepkit.streaming import tracks as st


def _arrival_files(src: str, tables: str, parts: int = 4) -> list[str]:
    """Writes the track rows as ``parts`` files in arrival order (made for the test)."""
    table = pq.read_table(os.path.join(tables, "track_records.parquet"))
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending")]))
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def test_ingest_resumes_without_loss_or_repeats(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    src = os.path.join(scratch_dir, "src")
    os.makedirs(staged)
    os.makedirs(src)
    files = _arrival_files(staged, sf0001)
    target, cp = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "cp")
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        stream = st.read_stream(spark, src, "*.parquet", max_files_per_trigger=1)
        st.ingest_stream(stream, target, cp)
        if i == 1:
            # A second run with no new files adds nothing.
            st.ingest_stream(st.read_stream(spark, src, "*.parquet"), target, cp)
    got = spark.read.parquet(target)
    raw = spark.read.parquet(os.path.join(sf0001, "track_records.parquet"))
    assert got.count() == raw.select("export_id", "row_no").distinct().count()
    assert got.subtract(raw).count() == 0
    assert got.groupBy("export_id", "row_no").count().filter("count > 1").count() == 0


def test_running_counts_survive_restart(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    src = os.path.join(scratch_dir, "src")
    os.makedirs(staged)
    os.makedirs(src)
    files = _arrival_files(staged, sf0001, parts=3)
    result, cp = os.path.join(scratch_dir, "genres"), os.path.join(scratch_dir, "cp")
    for f in files:
        os.link(f, os.path.join(src, os.path.basename(f)))
        st.category_counts_stream(st.read_stream(spark, src, "*.parquet"), result, cp)
    got = dict(st.read_result(spark, result).collect())
    raw = pq.read_table(os.path.join(sf0001, "track_records.parquet")).to_pandas()
    want = raw.drop_duplicates(["export_id", "row_no"])["track_genre"].fillna("Unknown").value_counts()
    assert got == want.to_dict()
