"""Raw export parsing agrees with a line-by-line reading by Python's csv module."""

from __future__ import annotations

import collections
import os

import pytest

import brute_exports as brute
from prepkit.sources import export_files

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _lines(spark, folder):
    return spark.read.parquet(os.path.join(folder, "export_lines.parquet"))


def test_header_names(spark, folder):
    got = sorted(tuple(r) for r in export_files.header_names(_lines(spark, folder)).collect())
    assert got == sorted(brute.headers(brute.load(folder)))


def test_typed_rows(spark, folder):
    files = brute.load(folder)
    rows = export_files.typed_rows(_lines(spark, folder)).collect()
    got = {(r["export_id"], r["line_no"]): tuple(r[c] for c in brute.COLS) for r in rows}
    want = {(e, no): tuple(brute.conv(f[i], brute.TYPES[c]) for i, c in enumerate(brute.COLS))
            for e, no, _, f, ok in brute.good_lines(files) if ok}
    assert got == want


def test_quarantine_and_counts(spark, folder):
    files = brute.load(folder)
    bad = sorted((e, no, line) for e, no, line, _, ok in brute.good_lines(files) if not ok)
    got = sorted(tuple(r) for r in export_files.quarantine(_lines(spark, folder)).collect())
    assert got == bad


def test_coercion_failures(spark, folder):
    files = brute.load(folder)
    want = collections.defaultdict(lambda: [0, 0, 0])
    for _, _, _, f, ok in brute.good_lines(files):
        if not ok:
            continue
        for i, c in enumerate(brute.COLS):
            if i >= len(f):
                continue
            want[c][0] += 1
            if f[i].strip() in brute.TOKENS:
                want[c][1] += 1
            elif brute.TYPES[c] != "string" and brute.conv(f[i], brute.TYPES[c]) is None:
                want[c][2] += 1
    got = {r.column: [r.n_cells, r.n_null, r.n_rejected]
           for r in export_files.coercion_failures(_lines(spark, folder)).collect()}
    assert got == dict(want)


def test_inferred_types(spark, folder):
    got = {(r.export_id, r.column_name): r.inferred_type
           for r in export_files.inferred_types(_lines(spark, folder)).collect()}
    assert got == brute.inferred(brute.load(folder))


def test_validation_statuses(spark, folder):
    lines = _lines(spark, folder)
    exports = spark.read.parquet(os.path.join(folder, "track_exports.parquet"))
    records = spark.read.parquet(os.path.join(folder, "track_records.parquet"))
    v = {r.export_id: r for r in export_files.validation(exports, records, lines).collect()}
    assert len(v) == exports.count()
    typed = {r[0] for r in records.select("export_id").distinct().collect()}
    raw = {r[0] for r in lines.select("export_id").distinct().collect()}
    for e, r in v.items():
        status = "loaded" if e in typed else "raw" if e in raw else "lost"
        assert r.status == status
        if r.declared_rows is None:
            assert r.declared_match is None
