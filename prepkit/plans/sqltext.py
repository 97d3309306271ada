"""Fragments of DuckDB SQL shared by the reference queries of the track jobs."""

from __future__ import annotations

from prepkit.plans.tables import TRACK_COLUMN_TYPES


def nan_sql(expr: str) -> str:
    """NaN test on the value's text, which DuckDB's column statistics cannot prune away."""
    return f"(CAST({expr} AS VARCHAR) ILIKE '%nan')"


def finite_sql(expr: str) -> str:
    return (f"({expr} IS NOT NULL AND NOT CAST({expr} AS VARCHAR) ILIKE '%nan' "
            f"AND NOT CAST({expr} AS VARCHAR) ILIKE '%inf%')")


def missing_sql(c: str) -> str:
    if TRACK_COLUMN_TYPES[c] == "double":
        return f'("{c}" IS NULL OR {nan_sql(chr(34) + c + chr(34))})'
    return f'("{c}" IS NULL)'


def clean_sql(c: str) -> str:
    """The column as double with NaN as null."""
    if TRACK_COLUMN_TYPES[c] == "double":
        return f'CASE WHEN {nan_sql(chr(34) + c + chr(34))} THEN NULL ELSE "{c}" END'
    return f'CAST("{c}" AS DOUBLE)'


def rounded_sql(expr: str, d: int) -> str:
    return f"(round_even(({expr}) * 1e{d}, 0) / 1e{d} + 0.0)"


def quantiles_sql(expr: str, probs=(0.25, 0.5, 0.75)) -> list[str]:
    return [f"quantile_cont({expr}, {p})" for p in probs]


def moments_source(value_sql: str, table: str = "track_records", group_sql: str | None = None) -> str:
    """A derived table ``(g, v, m)``: each value with the minimum of its group, so means
    and deviations are taken over ``v - m`` and stay exact for large, narrow values."""
    g = f"{group_sql} AS g, " if group_sql else ""
    part = "PARTITION BY g" if group_sql else ""
    return (f"(SELECT *, min(v) OVER ({part}) AS m FROM "
            f"(SELECT {g}{value_sql} AS v FROM {table}))")


def mean_sql() -> str:
    return "(any_value(m) + avg(v - m))"


def std_sql(kind: str = "samp") -> str:
    return f"stddev_{kind}(v - m)"
