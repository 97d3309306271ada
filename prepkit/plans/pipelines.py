"""The full preparation run over the track table, as one function returning its tables.

In order: numeric coercion, outlier counts and summary, clipping of the clip column to whole-table
fences, the seeded 70/30 split, one-hot, ordinal, target and embedding-id encodings, min-max and
standard scaling fitted on train rows, and the missing-value analysis of the loaded table. Quartiles,
category ranks and ids are fitted once each and passed on, and the split rows are written once.
Encoders and scalers are parallel branches of one split table: all of their columns are added to the
same rows, so the prepared table is produced in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.config import FILE_COLUMNS, TrackConfig
from prepkit.functions.exprs import col, present
from prepkit.operators import columns, encode, missing, outliers, profile, scale, split
from prepkit.operators.stats import beside
from prepkit.plans.tables import output_dir, tracks
from prepkit.sources import versioned


def _labels(cfg: TrackConfig) -> dict:
    return {"missing_label": cfg.missing_label}


def prepared_rows(rows: DataFrame, cfg: TrackConfig = TrackConfig(), ranks: DataFrame | None = None,
                  vocab: DataFrame | None = None) -> DataFrame:
    """One row per split row with every encoding and both scalings added in one pass.

    The train-side figures come from two aggregations: one for the vocabulary size and
    target means, one for both scalers' fits. Category ranks and ids are fitted unless given.
    """
    feats = present(rows, cfg.features)
    cat = cfg.category
    figures = encode.train_figures(rows, cat, cfg.targets, **_labels(cfg))
    enc = encode.add_one_hot(rows, cat, size=figures["size"], **_labels(cfg))
    enc = encode.add_ordinal(enc, cat, fit=ranks, **_labels(cfg))
    enc = encode.add_target(enc, cat, cfg.targets, overall=figures["overall"])
    enc = encode.add_embedding_id(enc, cat, vocab=vocab, **_labels(cfg))
    params = scale.fit_all(scale.prepare(rows, feats, ["split"]), feats)
    for s in scale.SCALERS:
        enc = scale.add_scaled(enc, params[s], f"{s}_")
    encoded = ["hot_feature", "n_hot", f"{cat}_ordinal",
               *[f"{cat}_target_{t}" for t in cfg.targets], f"{cat}_embedding_id"]
    scaled = [f"{s}_{f}" for s in scale.SCALERS for f in feats]
    return enc.select(*[col(k) for k in cfg.key], "split", col(cfg.clip_column).alias(f"{cfg.clip_column}_clipped"),
                      *encoded, *scaled)


def preprocessing_pipeline(df: DataFrame, cfg: TrackConfig = TrackConfig(),
                           store: Callable[[DataFrame], DataFrame] = versioned.written) -> dict[str, DataFrame]:
    """All tables of a preparation run; ``prepared`` holds one row per input row.

    ``store`` writes the prepared rows and reads them back, as later tables are made from them.
    """
    feats, clip = present(df, cfg.features), cfg.clip_column
    typed = columns.coerce_numeric(df, feats)
    quartiles = outliers.collect_quartiles(typed, cfg.outlier_columns, cfg.iqr_k)
    fences = {n: (quartiles[n]["lower"], quartiles[n]["upper"]) if n in quartiles else (None, None)
              for n in present(df, cfg.outlier_columns)}
    none = dict.fromkeys(("q1", "q3", "iqr", "lower", "upper"))
    clipped = outliers.iqr_clip(typed, clip, fences=fences[clip], replace=True)
    rows = versioned.written(split.train_test_split(clipped, list(cfg.key), cfg.test_size, cfg.seed))
    ranks = versioned.written(encode.ordinal_fit(rows, cfg.category, **_labels(cfg)))
    vocab = versioned.written(encode.embedding_vocab(rows, cfg.category, output_dim=cfg.embedding_dim, **_labels(cfg)))
    prepared = store(prepared_rows(rows, cfg, ranks, vocab))
    medians = columns.rounded({n: quartiles[n]["median"] for n in feats if n in quartiles}, df.sparkSession)
    return {
        "shape": profile.table_shape(df),
        "outliers": outliers.outliers_beyond(typed, fences),
        "outlier_summary": outliers.iqr_outlier_summary(typed, cfg.outlier_columns, fences=fences),
        "clip_report": outliers.iqr_clip_report(typed, clip, quartiles=quartiles.get(clip, none)),
        "split_summary": split.split_summary(df, cfg.test_size),
        "ordinal_mapping": ranks,
        "target_mapping": encode.target_mapping(rows, cfg.category, cfg.targets),
        "embedding_vocab": vocab,
        "prepared": prepared,
        "scaled_stats": scale.scaled_stats(prepared, feats),
        "missing_analysis": missing.missing_value_analysis(df, feats, cfg.drop_threshold_pct, medians=medians),
    }


def preprocess_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full preparation run. Publishes the prepared rows, then all other tables of the run, and returns
    the prepared rows: split, encodings and both scalings of every row."""
    out = output_dir(spark, "preprocess_tracks", tables_dir)

    def store(prepared: DataFrame) -> DataFrame:
        return spark.read.parquet(versioned.publish(spark, f"{out}/prepared", {"rows": prepared}) + "/rows")

    tables = preprocessing_pipeline(tracks(spark, tables_dir), store=store)
    prepared = tables.pop("prepared")
    versioned.publish(spark, f"{out}/reports", tables)
    return prepared


def preparation_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows after each preparation step: ``step, position, export_id, row_no, column, value``.

    Steps are loaded, clipped, encoded and scaled, in this order; values are shown as text."""
    df, cfg = tracks(spark, tables_dir), TrackConfig()
    first = versioned.written(profile.preview(df, 10, cfg.key).select(
        F.row_number().over(Window.orderBy(*[col(k).asc_nulls_last() for k in cfg.key])).alias("position"), *FILE_COLUMNS, "export_id"))
    prepared = preprocess_tracks(spark, tables_dir)
    # Delivered copies of a row are equal, so that one of them stands for all.
    shown = beside(first.select("position", *cfg.key), prepared.dropDuplicates(list(cfg.key)), list(cfg.key))
    scaled = [c for c in shown.columns if c.split("_", 1)[0] in scale.SCALERS]
    clipped = f"{cfg.clip_column}_clipped"
    encoded = [c for c in shown.columns if c not in (*scaled, clipped, "position", *cfg.key)]

    def cells(table: DataFrame, step: str, names: Sequence[str]) -> DataFrame:
        return table.select(F.lit(step).alias("step"), "position", *cfg.key, F.inline(F.array(*[
            F.struct(F.lit(n).alias("column"), columns.stringify(col(n), dict(table.dtypes)[n] == "boolean").alias("value"))
            for n in names])))

    return (cells(first, "loaded", FILE_COLUMNS).unionByName(cells(shown, "clipped", [clipped]))
            .unionByName(cells(shown, "encoded", encoded)).unionByName(cells(shown, "scaled", scaled)))
