"""A preparation that is fitted once, stored as tables, and applied to later rows without refitting.

The fit of a table of past rows consists of:

* ``fences``: the interquartile-range fences that a column is clipped to;
* ``scaling``: each feature's offset and divisor, as the standard scaler fits them after clipping;
* ``ranks``: each category's position among the sorted ones;
* ``means``: each category's mean of every target;
* ``overall``: every target's mean over all rows, for categories that the past doesn't know.

What is applied depends on these tables alone, so that rows never influence each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.config import TrackConfig
from prepkit.functions.exprs import as_double, col, present, small_table
from prepkit.operators import encode, outliers, scale
from prepkit.operators.stats import beside

TABLES = ("fences", "scaling", "ranks", "means", "overall")


def _clipped(df: DataFrame, name: str, lower: float | None, upper: float | None) -> DataFrame:
    return df.withColumn(name, outliers.clip_expr(as_double(df, name), lower, upper))


def fit(past: DataFrame, cfg: TrackConfig = TrackConfig()) -> dict[str, DataFrame]:
    """The fitted tables, by the names in :data:`TABLES`."""
    spark, clip = past.sparkSession, cfg.clip_column
    lower, upper = outliers.collect_fences(past, [clip], cfg.iqr_k)[clip]
    rows = _clipped(past, clip, lower, upper).withColumn("split", F.lit("train"))
    features = present(rows, cfg.features)
    scaling = scale.fit(scale.prepare(rows, features, ["split"]), features, "standard")
    overall = encode.train_figures(rows, cfg.category, cfg.targets)["overall"]
    means = encode.target_fit(rows, cfg.category, cfg.targets).groupBy("category").agg(
        *[F.max(F.when(F.col("target") == t, F.col("mean"))).alias(t) for t in cfg.targets])
    return {
        "fences": small_table(spark, [(clip, lower, upper)], "column string, lower double, upper double"),
        "scaling": small_table(spark, [(n, *fitted) for n, fitted in scaling.items()],
                               "column string, offset double, divisor double"),
        "ranks": encode.ordinal_fit(rows, cfg.category, missing_label=cfg.missing_label),
        "means": means,
        "overall": small_table(spark, list(overall.items()), "target string, mean double"),
    }


def apply(rows: DataFrame, fitted: Mapping[str, DataFrame], keep: Sequence[str],
          cfg: TrackConfig = TrackConfig(), unseen: float = -1.0) -> DataFrame:
    """``keep...``, the scaled features, ``<category>_ordinal`` and ``<category>_target_<t>`` of each row.

    Only fences, scaling and overall means, a row per column each, are read to the driver; the tables
    that grow with the categories are joined.
    """
    for fence in fitted["fences"].collect():
        rows = _clipped(rows, fence["column"], fence["lower"], fence["upper"])
    scaling = {r["column"]: (r["offset"], r["divisor"]) for r in fitted["scaling"].collect()}
    names = [n for n in cfg.features if n in scaling]
    overall = {r["target"]: r["mean"] for r in fitted["overall"].collect()}
    ranked = beside(rows.withColumn("_category", encode.category(cfg.category, cfg.missing_label)),
                    fitted["ranks"].select(F.col("category").alias("_category"), F.col("rank").alias("_rank")), ["_category"])
    means = fitted["means"].select(F.col("category").alias("_label"), *[col(t).alias(f"_mean_{t}") for t in cfg.targets])
    joined = ranked.join(means, col(cfg.category).cast("string") == F.col("_label"), "left")
    scaled = scale.add_scaled(joined, {n: scaling[n] for n in names}, "_scaled_")
    return scaled.select(
        *[col(k) for k in keep], *[F.col(f"_scaled_{n}").alias(n) for n in names],
        F.coalesce(F.col("_rank").cast("double"), F.lit(unseen)).alias(f"{cfg.category}_ordinal"),
        *[F.coalesce(F.col(f"_mean_{t}"), F.lit(overall[t]).cast("double")).alias(f"{cfg.category}_target_{t}")
          for t in cfg.targets])
