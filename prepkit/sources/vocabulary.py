"""A vocabulary whose ids never change: new categories get the next free ones.

Ids follow the order in which the categories first arrived. The table is kept between runs, so that
models and encodings saved with an id stay valid when later rows bring new categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.encode import category, positions
from prepkit.sources import versioned


def read(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``category, id, first_loaded_at``, or None before the first run."""
    return versioned.read_part(spark, table_dir, "vocabulary")


def extend(spark: SparkSession, rows: DataFrame, name: str, table_dir: str, arrived: str = "loaded_at",
           missing_label: str = "Missing") -> DataFrame:
    """Adds the categories of ``rows[name]`` that the vocabulary lacks, and returns it whole.

    They are numbered by their earliest ``arrived``, then in binary order. A null category counts as
    ``missing_label``. Without new categories nothing is written.
    """
    known = read(spark, table_dir)
    new = rows.groupBy(category(name, missing_label).alias("category")).agg(F.min(arrived).alias("first_loaded_at"))
    first = 0
    if known is not None:
        new = new.join(known.select("category"), "category", "left_anti")
        first = known.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]
    numbered = positions(new, ["first_loaded_at", "category"], "id").select(
        "category", (F.col("id") + first).alias("id"), "first_loaded_at")
    if known is not None:
        if numbered.isEmpty():
            return known
        numbered = known.unionByName(numbered)
    versioned.publish(spark, table_dir, {"vocabulary": numbered})
    return read(spark, table_dir)
