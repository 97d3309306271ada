"""Uniform random shards of exact sizes, without a global sort.

Every row gets a place in one random order of all rows, and the order is cut into shards
of equal size. How many rows of each input partition fall into each stretch of the order
follows a multivariate hypergeometric law. That matrix is drawn exactly; each partition
deals its rows out at random by its line of the matrix; the rows are exchanged; and each
stretch shuffles what arrived. All orders are equally likely, and sizes are exact.

The matrix is never held whole. It is drawn by halving the partitions again and again, and
each task follows its own path of the tree with random numbers that depend only on the seed
and the place in the tree, so that a task that runs again deals its rows out as before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NumPy draws from populations below this size; larger ones are drawn from a table.
_NUMPY_LIMIT = 1_000_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among the ``good`` ones, from a table of the law.

    The table spans 12 standard deviations on either side; beyond, the probability is under
    1e-30.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    total = good + bad
    mean = drawn * (good / total)
    spread = np.sqrt(mean * (bad / total) * ((total - drawn) / total)) + 1
    k = np.arange(max(low, int(mean - 12 * spread)), min(high, int(mean + 12 * spread)) + 1, dtype=float)
    steps = (np.log(good - k[:-1]) + np.log(drawn - k[:-1])
             - np.log(k[1:]) - np.log(bad - drawn + k[1:]))
    log_chance = np.r_[0.0, np.cumsum(steps)]
    chance = np.cumsum(np.exp(log_chance - log_chance.max()))
    return int(k[min(np.searchsorted(chance, rng.random() * chance[-1], side="right"), len(k) - 1)])


def split(rng: np.random.Generator, sizes: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` rows come from each of several groups of the given sizes.

    The groups are halved again and again, and all halves of a level are drawn at once.
    """
    levels = [np.pad(sizes, (0, (1 << max(0, len(sizes) - 1).bit_length()) - len(sizes)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    out = np.array([drawn], dtype=np.int64)
    for level in reversed(levels[:-1]):
        left, right = level[::2], level[1::2]
        small = left + right < _NUMPY_LIMIT
        first = rng.hypergeometric(np.where(small, left, 0), np.where(small, right, 0), np.where(small, out, 0))
        for i in np.flatnonzero(~small).tolist():
            first[i] = hypergeometric(rng, int(left[i]), int(right[i]), int(out[i]))
        out = np.stack([first, out - first], axis=1).ravel()
    return out[:len(sizes)]


def matrix_line(rows: np.ndarray, stretches: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """One partition's line of the matrix: its rows in each stretch of the random order.

    ``rows`` are the sizes of all partitions, ``stretches`` those of all stretches. The
    lines of all partitions add up to ``stretches``.
    """
    low, high, own = 0, len(rows), stretches
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = split(rng, own, int(rows[low:middle].sum()))
        low, high, own = (low, middle, left) if partition < middle else (middle, high, own - left)
    return own


def equal_parts(total: int, parts: int) -> np.ndarray:
    """``total`` as ``parts`` sizes that differ by one at most, the larger ones first."""
    return np.array([total // parts + (i < total % parts) for i in range(parts)], dtype=np.int64)


def shuffle_to_shards(df: DataFrame, shards: int = 16, seed: int = 11,
                      stretch_rows: int = 50_000) -> DataFrame:
    """Adds ``shard`` and ``slot``: the row's shard, and its place there, gapless from 0.

    Shard sizes differ by one at most. A task shuffles at most ``stretch_rows`` rows of a
    shard at a time. Rows are read twice, and must come in the same partitions both times,
    as those of files do. Nulls, equal rows and empty tables need no care, as contents don't
    matter; with fewer rows than shards, the last shards are empty. Columns named ``shard``
    or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    rows = np.array([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)], dtype=np.int64)
    cuts = [equal_parts(n, max(1, -(-n // stretch_rows))) for n in equal_parts(int(rows.sum()), shards).tolist()]
    stretches = np.concatenate(cuts)
    shard_of = np.repeat(np.arange(shards), [len(c) for c in cuts])
    first_slot = np.concatenate([np.cumsum(c) - c for c in cuts])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        left = matrix_line(rows, stretches, partition, seed) if partition < len(rows) else stretches * 0
        rng = np.random.default_rng([seed, 1, partition])
        for batch in batches:
            n = batch.num_rows
            # The rows of this batch are a random part of what the partition still has to deal.
            own = split(rng, left, n)
            left = left - own
            stretch = rng.permutation(np.repeat(np.arange(len(own)), own))
            columns = [*batch.columns, pa.array(stretch.astype(np.int32)), pa.array(rng.random(n))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "shard", "slot"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    dealt = df.mapInArrow(deal, f"{fields}, shard int, slot double")
    exchanged = dealt.repartitionById(len(stretches), F.col("shard")).sortWithinPartitions("shard", "slot")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            stretch = batch.column("shard").to_numpy()
            slots = np.empty(len(stretch), dtype=np.int64)
            for s in np.unique(stretch).tolist():
                here = np.flatnonzero(stretch == s)
                slots[here] = first_slot[s] + seen.get(s, 0) + np.arange(len(here))
                seen[s] = seen.get(s, 0) + len(here)
            columns = [*batch.columns[:-2], pa.array(shard_of[stretch].astype(np.int32)), pa.array(slots)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return exchanged.mapInArrow(number, f"{fields}, shard int, slot bigint")
