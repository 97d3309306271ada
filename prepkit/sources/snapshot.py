"""A current-state table of tracks, kept up to date by merging exports into it.

The table holds, per ``(track_id, track_genre)``, the newest exported version (latest
``exported_at``, then larger ``export_id``, then larger ``row_no``) and the number of
distinct ``(export_id, row_no)`` rows seen for it. A merge:

1. drops rows already applied (a ledger of their ``(export_id, row_no)`` is stored with the
   table), so re-applying an export changes nothing and its late rows still count;
2. reduces the new rows to one candidate per key with a ``max`` over a version struct,
   which aggregates map-side and so tolerates keys that repeat in many exports;
3. unions the candidates with the current state and reduces again;
4. writes the result as a new numbered version next to the old one and marks it
   committed only after both the state and the ledger are written.

Readers take the newest committed version, so a merge that stops half way leaves the
previous version in place. Because the reduction is a ``max`` and a sum over disjoint
rows, applying exports in any order, or in any batches, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.sources import versioned

KEY = ("track_id", "track_genre")
ROW_KEY = ("export_id", "row_no")
VERSION = ("exported_at", "export_id", "row_no")
PAYLOAD = ("popularity", "duration_ms", "explicit")


def _candidates(updates: DataFrame) -> DataFrame:
    rows = updates.filter(F.col("track_id").isNotNull()).dropDuplicates(list(ROW_KEY))
    version = F.struct(*[F.col(c) for c in (*VERSION, *PAYLOAD)])
    return rows.groupBy(*KEY).agg(F.max(version).alias("latest"),
                                  F.count(F.lit(1)).alias("n_versions"))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return versioned.read_part(spark, table_dir, "state")


def merge_exports(spark: SparkSession, updates: DataFrame, table_dir: str) -> str:
    """Merges the rows of ``updates`` into the table; returns the committed version folder."""
    last = versioned.latest(spark, table_dir)
    new = updates
    state = None
    ledger = None
    if last:
        state = spark.read.parquet(f"{last}/state")
        ledger = spark.read.parquet(f"{last}/ledger")
        seen = ledger.select(*[F.col(c).alias(f"_{c}") for c in ROW_KEY])
        new = updates.join(seen, F.expr(" and ".join(f"{c} <=> _{c}" for c in ROW_KEY)), "left_anti")
    cand = _candidates(new)
    applied = new.select(*ROW_KEY).distinct()
    if state is not None:
        cand = (state.unionByName(cand).groupBy(*KEY)
                .agg(F.max("latest").alias("latest"), F.sum("n_versions").alias("n_versions")))
        applied = ledger.unionByName(applied)
    return versioned.publish(spark, table_dir, {"state": cand, "ledger": applied})


def current_table(state: DataFrame) -> DataFrame:
    """The state flattened to ``track_id, track_genre, export_id, row_no, exported_at,
    popularity, duration_ms, explicit, n_versions``."""
    return state.select(*KEY, "latest.export_id", "latest.row_no", "latest.exported_at",
                        *[f"latest.{c}" for c in PAYLOAD],
                        F.col("n_versions").cast("bigint").alias("n_versions"))
