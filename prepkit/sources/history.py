"""All versions of each record with their periods, in a table that merges keep up to date.

Versions of a record (equal ``group`` columns, nulls are equal) follow each other by ``ORDER``. The
table is cut into buckets by a hash of the record. A merge finds the rows that the table doesn't hold
yet, and writes anew only the buckets that get some; there they take their place among earlier and
later versions. A small list says where the newest rows of each bucket lie, and is committed when all is
written: a merge that stops half way changes nothing, and one that brings nothing new writes nothing.
Loading rows late, in parts or twice therefore gives the same table. Earlier files stay for those who
still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import col, small_table
from prepkit.sources import versioned

ROW_KEY = ("export_id", "row_no")
ORDER = ("exported_at", "export_id", "row_no")
ROWS_IN_BUCKET = 2_000_000


def with_periods(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Adds each version's number, the period it was valid in, and the change of ``value``."""
    versions = Window.partitionBy("bucket", *group).orderBy(*ORDER)
    until = F.lead("exported_at").over(versions)
    return rows.withColumns({
        "version": F.row_number().over(versions).cast("bigint"), "valid_from": F.col("exported_at"),
        "valid_to": until, "is_current": F.lead(F.lit(True)).over(versions).isNull(),
        f"{value}_change": col(value) - F.lag(value).over(versions)})


def _stored(spark: SparkSession, table_dir: str, buckets: DataFrame) -> DataFrame | None:
    """The rows of the listed buckets."""
    folders = [f"{table_dir}/rows/{r.merge}/bucket={r.bucket}" for r in buckets.collect()]
    return spark.read.parquet(*folders) if folders else None


def read(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All versions, or None if no merge has brought any."""
    buckets = versioned.read_part(spark, table_dir, "buckets")
    return None if buckets is None else _stored(spark, table_dir, buckets)


def merge(spark: SparkSession, updates: DataFrame, table_dir: str, group: Sequence[str] = ("track_id", "track_genre"),
          value: str = "popularity", buckets: int | None = None) -> int:
    """Merges rows into the table; returns how many buckets were written.

    Rows equal in ``export_id`` and ``row_no`` are copies of one. Rows without a value in the first
    group column are left out. The first merge sets the number of buckets: give one that suits the size
    the table will grow to, or it follows from the rows at hand.
    """
    current = versioned.read_part(spark, table_dir, "buckets")
    if current is not None:
        buckets = current.select("of").first()[0]
    elif buckets is None:
        buckets = updates.count() // ROWS_IN_BUCKET + 1
    columns = list(dict.fromkeys((*ROW_KEY, *group, "exported_at", value)))
    bucket = F.pmod(F.xxhash64(*group), F.lit(buckets)).cast("int").alias("bucket")
    new = updates.where(col(group[0]).isNotNull()).select(*columns, bucket).dropDuplicates(list(ROW_KEY))
    old = None
    if current is not None:
        old = _stored(spark, table_dir, current.join(new.select("bucket").distinct(), "bucket", "left_semi"))
    if old is not None:
        old = old.select(*columns, bucket)
        known = old.select(*[F.col(k).alias(f"_{k}") for k in ROW_KEY])
        new = new.join(known, F.expr(" and ".join(f"{k} <=> _{k}" for k in ROW_KEY)), "left_anti")
    new = versioned.written(new)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if not touched:
        return 0
    rows = new if old is None else new.unionByName(old.where(F.col("bucket").isin(touched)))
    name = uuid.uuid4().hex
    with_periods(rows.repartition("bucket"), group, value).write.partitionBy("bucket").parquet(f"{table_dir}/rows/{name}")
    entries = small_table(spark, [(b, name, buckets) for b in touched], "bucket int, merge string, of int")
    if current is not None:
        entries = entries.unionByName(current.where(~F.col("bucket").isin(touched)))
    versioned.publish(spark, table_dir, {"buckets": entries})
    return len(touched)
