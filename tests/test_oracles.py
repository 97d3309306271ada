"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

Runs over sf0.01 and over the small table copy with nulls, repeated rows and repeated
keys. Free-text ``reason`` columns are not compared.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from prepkit.plans import catalog, charts, cleaning, entities, exports, features, profiling, scheduled, streams

MODULES = (profiling, cleaning, features, charts, catalog, streams, exports, scheduled, entities)
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]
# Rows with the same key are exact copies, so these multisets compare as wholes.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, tables), sql, tables, ignore=("reason",))
