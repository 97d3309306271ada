"""A table's profile, kept up to date from one mergeable summary per export and column.

A summary holds the number of rows and of missing cells, a HyperLogLog sketch of the distinct values
and, for numeric columns, a KLL sketch of their order. Sketches of several exports merge into the one
of all their rows, so that a new export alone is read, and any set of exports has its profile without
reading a row again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.exprs import as_double, col, is_missing, kind_of, utc_month
from prepkit.sources import versioned

# Sketch sizes: a relative error of 0.8 % in distinct counts, ranks to about 0.3 %.
DISTINCT_BITS = 14
QUANTILE_K = 1000
QUARTILES = (0.25, 0.5, 0.75)


def _value(df: DataFrame, name: str) -> Column:
    """The cell as a whole number that stands for it in the distinct count; null if missing."""
    floating = kind_of(df.schema[name].dataType) == "floating"
    return F.when(~is_missing(df, name), F.xxhash64(as_double(df, name) if floating else col(name)))


def summarise(df: DataFrame, columns: Sequence[str], ordered: Sequence[str], by: Mapping[str, Column]) -> DataFrame:
    """``by..., column, n_rows, missing, uniques, ranks``; ``ranks`` is null for columns not in ``ordered``."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, name in enumerate(columns):
        aggs += [F.count_if(is_missing(df, name)).alias(f"missing{i}"),
                 F.hll_sketch_agg(_value(df, name), DISTINCT_BITS).alias(f"uniques{i}"),
                 (F.kll_sketch_agg_double(as_double(df, name), QUANTILE_K) if name in ordered
                  else F.lit(None).cast("binary")).alias(f"ranks{i}")]
    wide = df.groupBy(*[c.alias(k) for k, c in by.items()]).agg(*aggs)
    return wide.select(*by, F.inline(F.array(*[
        F.struct(F.lit(name).alias("column"), F.col("n_rows"), F.col(f"missing{i}").alias("missing"),
                 F.col(f"uniques{i}").alias("uniques"), F.col(f"ranks{i}").alias("ranks"))
        for i, name in enumerate(columns)])))


def update(spark: SparkSession, df: DataFrame, table_dir: str, columns: Sequence[str], ordered: Sequence[str],
           export: str = "export_id", exported_at: str = "exported_at") -> int:
    """Summarises the exports that are new or got further rows; returns how many these are.

    Their row counts, the only thing read of other exports, tell them apart.
    """
    counts = df.groupBy(export).agg(F.count(F.lit(1)).alias("now"))
    kept = versioned.read_part(spark, table_dir, "summaries")
    if kept is not None:
        before = kept.where(F.col("column") == columns[0]).groupBy(export).agg(F.sum("n_rows").alias("before"))
        counts = counts.join(before, export, "left").where(~F.col("now").eqNullSafe(F.col("before")))
    changed = versioned.written(counts.select(export))
    span = changed.agg(F.count(F.lit(1)).alias("n"), F.min(export).alias("first"), F.max(export).alias("last")).first()
    if span.n == 0 and kept is not None:
        return 0
    # The range reaches the scan, which skips files and row groups without a changed export.
    rows = df.where(col(export).between(span.first, span.last)).join(changed, export, "left_semi")
    new = summarise(rows, columns, ordered, {export: col(export), "month": utc_month(col(exported_at))})
    if kept is not None:
        new = kept.join(changed, export, "left_anti").unionByName(new)
    versioned.publish(spark, table_dir, {"summaries": new})
    return span.n


def monthly_profile(summaries: DataFrame) -> DataFrame:
    """``month, column, n_rows, missing, n_unique_approx, p25, p50, p75`` of all rows exported until the
    end of each month."""
    merged = [F.sum("n_rows").alias("n_rows"), F.sum("missing").alias("missing"),
              F.hll_union_agg("uniques").alias("uniques"), F.kll_merge_agg_double("ranks", QUANTILE_K).alias("ranks")]
    monthly = versioned.written(summaries.groupBy("month", "column").agg(*merged))
    months = monthly.select(F.col("month").alias("until")).distinct()
    # One row per month and column on each side, however many rows the exports have.
    upto = monthly.join(F.broadcast(months), F.col("month") <= F.col("until")).groupBy("until", "column").agg(*merged)
    some = F.kll_sketch_get_n_double("ranks") > 0
    quartiles = F.when(some, F.kll_sketch_get_quantile_double("ranks", F.array(*[F.lit(q) for q in QUARTILES])))
    return upto.select(F.col("until").alias("month"), "column", "n_rows", "missing",
                       F.hll_sketch_estimate("uniques").alias("n_unique_approx"),
                       *[quartiles[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
