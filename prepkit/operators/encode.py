"""Categorical encoders fitted on train rows and applied to every row.

Each encoder has a *fit*, a small DataFrame keyed by category, and an *apply* that joins
it back. The fitted tables grow with the number of categories, not rows, so the joins
are left to adaptive execution: it broadcasts a fit that is measured small at run time
and falls back to a shuffle join (with skew splitting) otherwise.

A null category is the label ``Missing`` for one-hot, ordinal and id encoders (it merges
with a stored ``Missing``); the target encoder keeps nulls out of its groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import col, round_half_even
from prepkit.sources.versioned import written
from prepkit.operators.split import HASH_COL


def category(name: str, missing_label: str = "Missing") -> Column:
    return F.coalesce(col(name).cast("string"), F.lit(missing_label))


def _train(df: DataFrame, split_col: str) -> DataFrame:
    return df.filter(F.col(split_col) == "train")


def vocabulary(df: DataFrame, name: str, split_col: str = "split",
               missing_label: str = "Missing") -> DataFrame:
    """``category``: the distinct categories among train rows."""
    return _train(df, split_col).select(category(name, missing_label).alias("category")).distinct()


def one_hot_encode(df: DataFrame, name: str, keep: Sequence[str], split_col: str = "split",
                   missing_label: str = "Missing") -> DataFrame:
    """``keep..., hot_feature, n_hot, n_features``: the one-hot row in index form.

    ``hot_feature`` is ``<name>_<category>`` when the category is in the train
    vocabulary, else null with ``n_hot`` 0. The index form holds any vocabulary size;
    :func:`one_hot_columns` expands it into one 0/1 column per feature.
    """
    return add_one_hot(df, name, split_col, missing_label).select(
        *[col(k) for k in keep], "hot_feature", "n_hot", "n_features")


def add_one_hot(df: DataFrame, name: str, split_col: str = "split",
                missing_label: str = "Missing", size: int | None = None) -> DataFrame:
    """Adds ``hot_feature, n_hot, n_features`` (see :func:`one_hot_encode`); ``size``,
    the train vocabulary size, is counted when not given."""
    vocab = vocabulary(df, name, split_col, missing_label)
    size = vocab.count() if size is None else size
    marked = vocab.select(F.col("category").alias("_oh_cat"), F.lit(True).alias("_seen"))
    cat = category(name, missing_label)
    joined = df.join(marked, cat == F.col("_oh_cat"), "left")
    seen = F.col("_seen").isNotNull()
    return (joined.withColumn("hot_feature", F.when(seen, F.concat(F.lit(f"{name}_"), cat)))
            .withColumn("n_hot", seen.cast("int"))
            .withColumn("n_features", F.lit(size).cast("int"))
            .drop("_oh_cat", "_seen"))


def one_hot_columns(df: DataFrame, name: str, categories: Sequence[str],
                    missing_label: str = "Missing") -> DataFrame:
    """Adds one double column ``<name>_<category>`` per listed category, in list order."""
    cat = category(name, missing_label)
    return df.select("*", *[(cat == F.lit(c)).cast("double").alias(f"{name}_{c}")
                            for c in categories])


def positions(df: DataFrame, order: Sequence[str], out: str = "rank",
              total: str | None = None) -> DataFrame:
    """Adds ``out``: each row's zero-based position in ``order`` (rows distinct in it),
    and with ``total`` the number of rows.

    The rows are range-partitioned on ``order``, numbered inside each partition, and
    shifted by the sizes of the partitions before them, so no task holds more than one
    range of the table; the offset table has one row per partition.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Range boundaries are sampled, so the partitions are written down once for both uses.
    ranged = written(df.repartitionByRange(parts, *[F.col(c) for c in order]).withColumn(
        "_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part").orderBy(*[F.col(c) for c in order])
    local = ranged.withColumn("_local", F.row_number().over(inside) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_total"))
    out_df = (local.join(F.broadcast(offsets), "_part")
              .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")))
    if total:
        out_df = out_df.withColumn(total, F.col("_total").cast("bigint"))
    return out_df.drop("_part", "_local", "_offset", "_total")


def ordinal_fit(df: DataFrame, name: str, split_col: str = "split",
                missing_label: str = "Missing") -> DataFrame:
    """``category, rank``: zero-based position among the train categories in binary order."""
    return positions(vocabulary(df, name, split_col, missing_label), ["category"])


def ordinal_encode(df: DataFrame, name: str, keep: Sequence[str], split_col: str = "split",
                   missing_label: str = "Missing", unseen: float = -1.0) -> DataFrame:
    """``keep..., <name>_ordinal``: the category's rank as double, ``unseen`` when new."""
    return add_ordinal(df, name, split_col, missing_label, unseen).select(
        *[col(k) for k in keep], f"{name}_ordinal")


def add_ordinal(df: DataFrame, name: str, split_col: str = "split",
                missing_label: str = "Missing", unseen: float = -1.0, fit: DataFrame | None = None) -> DataFrame:
    """Adds ``<name>_ordinal`` (see :func:`ordinal_encode`); ``fit``, the ranks, is computed when not given."""
    fit = (ordinal_fit(df, name, split_col, missing_label) if fit is None else fit).select(
        F.col("category").alias("_ord_cat"), F.col("rank").alias("_rank"))
    joined = df.join(fit, category(name, missing_label) == F.col("_ord_cat"), "left")
    return (joined.withColumn(f"{name}_ordinal",
                              F.coalesce(F.col("_rank").cast("double"), F.lit(unseen)))
            .drop("_ord_cat", "_rank"))


def _target_value(name: str) -> Column:
    return col(name).cast("int").cast("double")


def target_fit(df: DataFrame, name: str, targets: Sequence[str], split_col: str = "split") -> DataFrame:
    """``target, category, mean, n_train``: per non-null train category, the mean of each
    target's non-null values (unrounded; null when all are null)."""
    train = _train(df, split_col).filter(col(name).isNotNull())
    cat = col(name).cast("string")
    aggs = [F.count(F.lit(1)).alias("n_train")]
    aggs += [F.avg(_target_value(t)).alias(f"m{i}") for i, t in enumerate(targets)]
    g = train.groupBy(cat.alias("category")).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"m{i}").alias("mean"))
                        for i, t in enumerate(targets)])
    return g.select("category", "n_train", F.inline(entries)).select(
        "target", "category", "mean", "n_train")


def target_mapping(df: DataFrame, name: str, targets: Sequence[str], split_col: str = "split",
                   digits: int = 4) -> DataFrame:
    """The fitted target table with means rounded half to even for reading."""
    fit = target_fit(df, name, targets, split_col)
    return fit.select("target", "category", round_half_even(F.col("mean"), digits).alias("mean"),
                      "n_train")


def target_encode(df: DataFrame, name: str, targets: Sequence[str], keep: Sequence[str],
                  split_col: str = "split") -> DataFrame:
    """``keep..., <name>_target_<t>``: the category's train mean of each target.

    A null, unseen or all-null-target category gets the target's mean over all train
    rows (no smoothing; a train row's own target counts in its category's mean).
    """
    return add_target(df, name, targets, split_col).select(
        *[col(k) for k in keep], *[f"{name}_target_{t}" for t in targets])


def train_figures(df: DataFrame, name: str, targets: Sequence[str], split_col: str = "split",
                  missing_label: str = "Missing") -> dict:
    """One aggregation over train rows: the vocabulary size and each target's mean."""
    train = _train(df, split_col)
    row = train.agg(F.count_distinct(category(name, missing_label)).alias("_size"),
                    *[F.avg(_target_value(t)).alias(t) for t in targets]).collect()[0]
    return {"size": row["_size"], "overall": {t: row[t] for t in targets}}


def add_target(df: DataFrame, name: str, targets: Sequence[str],
               split_col: str = "split", overall: dict | None = None) -> DataFrame:
    """Adds ``<name>_target_<t>`` per target (see :func:`target_encode`); ``overall``
    holds the train-wide target means, computed when not given."""
    train = _train(df, split_col)
    if overall is None:
        overall = train.agg(*[F.avg(_target_value(t)).alias(t) for t in targets]).collect()[0]
    cat = col(name).cast("string")
    g = (train.filter(col(name).isNotNull())
         .groupBy(cat.alias("_fit_cat"))
         .agg(*[F.avg(_target_value(t)).alias(f"_m{i}") for i, t in enumerate(targets)]))
    out = df.join(g, cat == F.col("_fit_cat"), "left")
    for i, t in enumerate(targets):
        default = F.lit(overall[t]).cast("double")
        out = out.withColumn(f"{name}_target_{t}", F.coalesce(F.col(f"_m{i}"), default))
    return out.drop("_fit_cat", *[f"_m{i}" for i in range(len(targets))])


def embedding_vocab(df: DataFrame, name: str, split_col: str = "split",
                    missing_label: str = "Missing", output_dim: int = 3) -> DataFrame:
    """``column, category, id, input_dim, output_dim``: ids from 0 in order of first
    appearance in the shuffled train order (``shuffle_key``, then the row's key)."""
    train = _train(df, split_col).withColumn("_cat", category(name, missing_label))
    first = train.groupBy("_cat").agg(F.min(F.col(HASH_COL)).alias("_first"))
    ranked = positions(first, ["_first", "_cat"], "id", total="input_dim")
    return ranked.select(F.lit(name).alias("column"), F.col("_cat").alias("category"), "id",
                         "input_dim", F.lit(output_dim).cast("int").alias("output_dim"))


def embedding_ids(df: DataFrame, name: str, keep: Sequence[str], split_col: str = "split",
                  missing_label: str = "Missing", unseen: int = -1) -> DataFrame:
    """``keep..., <name>_embedding_id``: the vocabulary id, ``unseen`` for new categories."""
    return add_embedding_id(df, name, split_col, missing_label, unseen).select(
        *[col(k) for k in keep], f"{name}_embedding_id")


def add_embedding_id(df: DataFrame, name: str, split_col: str = "split",
                     missing_label: str = "Missing", unseen: int = -1, vocab: DataFrame | None = None) -> DataFrame:
    """Adds ``<name>_embedding_id`` (see :func:`embedding_ids`); ``vocab`` is computed when not given."""
    vocab = (embedding_vocab(df, name, split_col, missing_label) if vocab is None else vocab).select(
        F.col("category").alias("_vcat"), F.col("id").alias("_vid"))
    joined = df.join(vocab, category(name, missing_label) == F.col("_vcat"), "left")
    return (joined.withColumn(f"{name}_embedding_id",
                              F.coalesce(F.col("_vid"), F.lit(unseen)).cast("bigint"))
            .drop("_vcat", "_vid"))
