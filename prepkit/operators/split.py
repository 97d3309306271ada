"""Seeded, exact-size train/test split that does not depend on partitioning.

Every row gets ``h = md5("<seed>:<key...>")``, a uniform pseudo-random order. The test
set is the first ``ceil(test_size * n)`` rows in ``(h, key)`` order. To find that cut
without sorting the table, rows are counted per hash bucket (the first four hex digits
of ``h``, 65,536 buckets): buckets wholly before the cut are test, buckets after it are
train, and only the one bucket holding the cut is ranked with ``row_number``. The bucket
counts are a fixed-size table, so the driver reads them; the ranked bucket holds about
``n / 65536`` rows.

The result is the same on every run with the same seed and input, whatever the
partitioning or cluster size. Exact copies of a row share their hash, so whichever copy
ranks first the output multiset is the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.exprs import col, round_half_even

HASH_COL = "shuffle_key"
_BUCKET_DIGITS = 4


def shuffle_key(key: Sequence[str], seed: int) -> Column:
    """``md5`` of ``"<seed>:<k1>:<k2>..."``; its order is the shuffled row order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[col(k).cast("string") for k in key]))


def test_rows(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed exactly on the decimal value of ``test_size``."""
    frac = Fraction(str(test_size))
    return -((-n * frac.numerator) // frac.denominator)


def train_test_split(df: DataFrame, key: Sequence[str] = ("export_id", "row_no"),
                     test_size: float = 0.30, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Adds ``split`` (``train``/``test``) and ``shuffle_key`` to every row."""
    keyed = df.withColumn(HASH_COL, shuffle_key(key, seed))
    bucket = F.conv(F.substring(F.col(HASH_COL), 1, _BUCKET_DIGITS), 16, 10).cast("int")
    counts = sorted((r[0], r[1]) for r in
                    keyed.groupBy(bucket.alias("b")).agg(F.count(F.lit(1))).collect())
    n = sum(c for _, c in counts)
    need = test_rows(n, test_size)
    cut, left = -1, 0
    before = 0
    for b, c in counts:
        if before + c >= need > before:
            cut, left = b, need - before
            break
        before += c
    if need == 0 or cut < 0:
        return keyed.withColumn(split_col, F.lit("train"))
    plain = (keyed.filter(bucket != F.lit(cut))
             .withColumn(split_col, F.when(bucket < F.lit(cut), "test").otherwise("train")))
    order = Window.partitionBy(bucket).orderBy(F.col(HASH_COL), *[col(k) for k in key])
    edge = (keyed.filter(bucket == F.lit(cut))
            .withColumn(split_col, F.when(F.row_number().over(order) <= F.lit(left), "test")
                        .otherwise("train")))
    return plain.unionByName(edge)


def split_summary(df: DataFrame, test_size: float = 0.30, digits: int = 1) -> DataFrame:
    """``total, train_rows, test_rows, train_pct, test_pct`` of the split sizes."""
    frac = Fraction(str(test_size))
    total = F.count(F.lit(1))
    test = F.floor((total * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                   / F.lit(frac.denominator)).cast("bigint")
    out = df.agg(total.alias("total"), test.alias("test_rows"))

    def pct(c):
        return round_half_even(F.try_divide(c * F.lit(100.0), F.col("total")), digits)

    return out.select("total", (F.col("total") - F.col("test_rows")).alias("train_rows"),
                      "test_rows",
                      pct(F.col("total") - F.col("test_rows")).alias("train_pct"),
                      pct(F.col("test_rows")).alias("test_pct"))
