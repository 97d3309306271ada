"""Predicts a number of each row from its other columns by linear regression.

Besides the numeric columns, the model uses what train rows with the same genre, artists or track had
on average. These means shrink towards the next wider one where few rows are behind them: a track's
towards its artists', theirs towards the genre's, and that towards the mean of all. While the model
learns, a train row's means come from other parts of the rows than its own, else it would trust them
too much.

A model is a set of small tables. It is saved, read back and applied by joins and one expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import as_double, col, finite, small_table
from prepkit.sources.versioned import written

# How many rows' worth of weight the wider mean has beside a group's own rows.
PRIOR_ROWS = 5.0
# Parts of the train rows, each of which gets its means from the others.
PARTS = 5


@dataclass(frozen=True)
class Task:
    """What to predict, and from what: numeric columns, and groups from wide to narrow."""

    label: str
    features: tuple[str, ...]
    groups: tuple[str, ...] = ("track_genre", "artists", "track_id")
    key: tuple[str, ...] = ("export_id", "row_no")


def _filled(df: DataFrame, name: str) -> Column:
    value = as_double(df, name)
    return F.when(finite(value), value).otherwise(F.lit(0.0))


def _label(df: DataFrame, name: str) -> Column:
    value = as_double(df, name)
    return F.when(finite(value), value)


def _of_others(parts: DataFrame) -> DataFrame:
    """The sums per ``category`` and ``_part``, each over the category's other parts."""
    whole = Window.partitionBy("category")
    return parts.select("category", "_part", *[(F.sum(c).over(whole) - F.col(c)).alias(c) for c in ("total", "n")])


def _with_means(df: DataFrame, sums: Mapping[str, DataFrame], task: Task, overall: float) -> DataFrame:
    """Adds ``_mean0 ..``: each group's mean label, shrunk towards the one before.

    ``sums`` has each group's sum and number of labels per ``category``, or per ``category`` and ``_part``
    where rows of different parts get different means.
    """
    wider = F.lit(overall)
    for i, group in enumerate(task.groups):
        own = sums[group].withColumnsRenamed({"category": "_c", "_part": "_p", "total": "_t", "n": "_n"})
        same = col(group) == F.col("_c")
        if "_p" in own.columns:
            same &= F.col("_part") == F.col("_p")
        df = df.join(own, same, "left").drop("_c", "_p")
        total, n = F.coalesce("_t", F.lit(0.0)), F.coalesce("_n", F.lit(0))
        df = df.withColumn(f"_mean{i}", (total + PRIOR_ROWS * wider) / (n + PRIOR_ROWS)).drop("_t", "_n")
        wider = F.col(f"_mean{i}")
    return df


def fit(rows: DataFrame, task: Task, split_col: str = "split") -> dict[str, DataFrame]:
    """The model's tables, fitted on train rows whose label is known; no other label is read.

    ``coefficients`` has each input's range and weight; a ``mean_<group>`` table has the sum and number of labels
    per category. Without known labels the prediction is 0.
    """
    spark = rows.sparkSession
    train = written(rows.where((F.col(split_col) == "train") & _label(rows, task.label).isNotNull())
                    .select(task.label, *task.features, *task.groups,
                            F.pmod(F.xxhash64(*task.key), F.lit(PARTS)).alias("_part")))
    parts = {g: written(train.where(col(g).isNotNull()).groupBy(col(g).alias("category"), "_part").agg(
        F.sum(_label(train, task.label)).alias("total"), F.count(F.lit(1)).alias("n"))) for g in task.groups}
    tables = {f"mean_{g}": t.groupBy("category").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
              for g, t in parts.items()}
    value = _label(train, task.label)
    found = train.agg(F.avg(value).alias("mean"), F.min(value).alias("low"), F.max(value).alias("high"),
                      *[f(_filled(train, n)).alias(f"{k}{i}") for i, n in enumerate(task.features)
                        for k, f in (("low", F.min), ("high", F.max))]).first()
    schema = "input string, low double, high double, weight double"
    overall, low, high = (found[k] if found[k] is not None else 0.0 for k in ("mean", "low", "high"))
    bounds = {n: (found[f"low{i}"], found[f"high{i}"]) for i, n in enumerate(task.features)}
    inputs = [*task.features, *[f"_mean{i}" for i in range(len(task.groups))]]
    weights, intercept = [0.0] * len(inputs), overall
    if low < high:
        known = written(_with_means(train, {g: _of_others(t) for g, t in parts.items()}, task, overall).select(
            *[_filled(train, n).alias(n) for n in task.features], *inputs[len(task.features):], value.alias("_label")))
        model = LinearRegression(labelCol="_label", featuresCol="_inputs", solver="normal", regParam=1e-9).fit(
            VectorAssembler(inputCols=inputs, outputCol="_inputs").transform(known))
        weights, intercept = list(model.coefficients), model.intercept
    tables["coefficients"] = small_table(spark, [
        ("", low, high, float(intercept)), ("_overall", overall, overall, 0.0),
        *[(n, *bounds.get(n, (low, high)), float(w)) for n, w in zip(inputs, weights, strict=True)]], schema)
    return tables


def predict(rows: DataFrame, tables: Mapping[str, DataFrame], task: Task, out: str) -> DataFrame:
    """Adds ``out``: never missing, and between the smallest and the largest label the model learned from.

    Inputs count up to the range they had in train rows. Equal rows get equal predictions.
    """
    known = {r.input: r for r in tables["coefficients"].collect()}
    total = F.lit(known[""].weight)
    for name in task.features:
        own = known[name]
        total += F.lit(own.weight) * F.least(F.greatest(_filled(rows, name), F.lit(own.low)), F.lit(own.high))
    # Summed before the joins, which then carry one number of a row instead of all its inputs.
    scored = _with_means(rows.withColumn("_sum", total), {g: tables[f"mean_{g}"] for g in task.groups}, task,
                         known["_overall"].low)
    total = F.col("_sum")
    for i in range(len(task.groups)):
        total += F.lit(known[f"_mean{i}"].weight) * F.col(f"_mean{i}")
    bounded = F.least(F.greatest(total, F.lit(known[""].low)), F.lit(known[""].high))
    return scored.withColumn(out, bounded).drop("_sum", *[f"_mean{i}" for i in range(len(task.groups))])


def errors(scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ("split",)) -> DataFrame:
    """``by..., n, rmse, mae, bias`` over rows whose label is known."""
    apart = F.col(prediction) - _label(scored, label)
    return scored.groupBy(*by).agg(F.count(apart).alias("n"), F.sqrt(F.avg(apart * apart)).alias("rmse"),
                                   F.avg(F.abs(apart)).alias("mae"), F.avg(apart).alias("bias"))
