"""Min-max and standard scalers fitted on train rows.

Nulls and NaN become 0 *before* fitting, so those zeros take part in the statistics.
A column that is constant in train divides by 1. An infinite input is an error, raised
by the expression itself. The fit is one aggregation over train rows whose result (two
numbers per column) is applied as literals in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.exprs import as_double, col, present, round_half_even
from prepkit.operators.stats import describe_long

SCALERS = ("minmax", "standard")


def zero_filled(df: DataFrame, name: str) -> Column:
    """The column as double, null and NaN as 0, failing on an infinite value."""
    v = F.coalesce(as_double(df, name), F.lit(0.0))
    return F.when(F.abs(v) == F.lit(float("inf")),
                  F.raise_error(F.lit(f"infinite value in {name}; scaling needs finite input"))
                  .cast("double")).otherwise(v)


def prepare(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep...`` and each feature zero-filled."""
    return df.select(*[col(k) for k in keep], *[zero_filled(df, n).alias(n) for n in names])


def fit(prepared: DataFrame, names: Sequence[str], scaler: str,
        split_col: str = "split") -> dict[str, tuple[float, float]]:
    """``{column: (offset, divisor)}`` fitted on train rows."""
    train = prepared.filter(F.col(split_col) == "train")
    if scaler == "minmax":
        aggs = [a for i, n in enumerate(names)
                for a in (F.min(col(n)).alias(f"a{i}"), F.max(col(n)).alias(f"b{i}"))]
    elif scaler == "standard":
        aggs = [a for i, n in enumerate(names)
                for a in (F.avg(col(n)).alias(f"a{i}"), F.stddev_pop(col(n)).alias(f"b{i}"))]
    else:
        raise ValueError(f"unknown scaler {scaler!r}; expected one of {SCALERS}")
    row = train.agg(*aggs).collect()[0]
    out = {}
    for i, n in enumerate(names):
        a, b = row[f"a{i}"], row[f"b{i}"]
        if scaler == "minmax":
            lo, hi = a, b
            if lo is None:
                out[n] = (0.0, 1.0)
            else:
                out[n] = (lo, 1.0 if hi == lo else hi - lo)
        else:
            mean, std = a, b
            out[n] = (mean if mean is not None else 0.0,
                      1.0 if std is None or std == 0.0 else std)
    return out


def fit_all(prepared: DataFrame, names: Sequence[str], scalers: Sequence[str] = SCALERS,
            split_col: str = "split") -> dict[str, dict[str, tuple[float, float]]]:
    """``{scaler: {column: (offset, divisor)}}`` for several scalers from one aggregation."""
    train = prepared.filter(F.col(split_col) == "train")
    aggs = []
    for i, n in enumerate(names):
        c = col(n)
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.avg(c).alias(f"mu{i}"),
                 F.stddev_pop(c).alias(f"sd{i}")]
    row = train.agg(*aggs).collect()[0] if aggs else {}
    out: dict[str, dict[str, tuple[float, float]]] = {}
    for s in scalers:
        params = {}
        for i, n in enumerate(names):
            if s == "minmax":
                lo, hi = row[f"lo{i}"], row[f"hi{i}"]
                params[n] = (0.0, 1.0) if lo is None else (lo, 1.0 if hi == lo else hi - lo)
            elif s == "standard":
                mu, sd = row[f"mu{i}"], row[f"sd{i}"]
                params[n] = (mu if mu is not None else 0.0, 1.0 if sd is None or sd == 0.0 else sd)
            else:
                raise ValueError(f"unknown scaler {s!r}; expected one of {SCALERS}")
        out[s] = params
    return out


def transform(prepared: DataFrame, params: dict[str, tuple[float, float]],
              keep: Sequence[str], digits: int = 4) -> DataFrame:
    """``keep...`` and ``(x - offset) / divisor`` rounded half to even per column."""
    outs = [round_half_even((col(n) - F.lit(float(o))) / F.lit(float(d)), digits).alias(n)
            for n, (o, d) in params.items()]
    return prepared.select(*[col(k) for k in keep], *outs)


def scale(split_df: DataFrame, names: Sequence[str], scaler: str,
          keep: Sequence[str] = ("export_id", "row_no", "split"),
          split_col: str = "split", digits: int = 4) -> DataFrame:
    """Scales the features of a split table with a scaler fitted on its train rows."""
    names = present(split_df, names)
    keep = list(dict.fromkeys([*keep, split_col]))
    prepared = prepare(split_df, names, keep)
    return transform(prepared, fit(prepared, names, scaler, split_col), keep, digits)


def scale_all(split_df: DataFrame, names: Sequence[str], scalers: Sequence[str] = SCALERS,
              split_col: str = "split", digits: int = 4) -> DataFrame:
    """Adds ``<scaler>_<column>`` of every scaler, all fitted together in one pass over the train rows."""
    names = present(split_df, names)
    params = fit_all(prepare(split_df, names, [split_col]), names, scalers, split_col)
    for s in scalers:
        split_df = add_scaled(split_df, params[s], f"{s}_", digits)
    return split_df


def scaled_stats(scaled: DataFrame, names: Sequence[str], scalers: Sequence[str] = SCALERS,
                 split_col: str = "split", digits: int = 4) -> DataFrame:
    """``scaler, split, column, count, mean, std, min, p25, p50, p75, max`` of all ``<scaler>_<column>``."""
    d = describe_long(scaled, [f"{s}_{n}" for s in scalers for n in names], group=(split_col,))

    def r(c):
        return round_half_even(c, digits)

    return d.select(F.substring_index("column", "_", 1).alias("scaler"), F.col(split_col).alias("split"),
                    F.regexp_replace("column", "^[^_]*_", "").alias("column"), "count",
                    r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
                    r(F.col("min")).alias("min"), r(F.col("q")[0]).alias("p25"),
                    r(F.col("q")[1]).alias("p50"), r(F.col("q")[2]).alias("p75"),
                    r(F.col("max")).alias("max"))


def add_scaled(df: DataFrame, params: dict[str, tuple[float, float]], prefix: str,
               digits: int = 4) -> DataFrame:
    """Adds ``<prefix><column>`` scaled with fitted ``params`` to every row of ``df``."""
    return df.withColumns({
        f"{prefix}{n}": round_half_even((zero_filled(df, n) - F.lit(float(o))) / F.lit(float(d)),
                                        digits)
        for n, (o, d) in params.items()})
