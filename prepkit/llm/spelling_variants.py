"""Groups spelling variants: words one letter apart, led to the common form they come from.

The words that share their first or last letters make a minimal acceptor: a machine of states whose
paths spell exactly these words. It is composed with a transducer that makes one edit, and with the
acceptor again. Each accepted path is a pair of words one edit apart, and what many words have in
common is worked through once.

Two such words differ in one place. If it lies in their second half, they share the first, else they
share the second. So every word enters one group for each half, and a pair counts in one of them only.
A group of more than ``most`` words is halved again in the same way, so that no task holds more,
however many words begin or end alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.tables import written
from prepkit.operators.graph import follow

# Words that one acceptor holds, and pairs that leave a task at once.
MOST_IN_GROUP = 20_000
PAIRS_AT_ONCE = 50_000

_GROUP = ("size", "before", "after")


class Acceptor:
    """A minimal machine for sets of words. States that accept the same endings are one state;
    arcs lead to states made earlier."""

    def __init__(self) -> None:
        self._states: list[tuple[bool, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in self._known:
            self._known[key] = len(self._states)
            self._states.append((final, dict(arcs)))
        return self._known[key]

    def add(self, words: list[str]) -> int:
        """The state that accepts exactly these words, which must be sorted."""
        path: list[list] = [[False, []]]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                done = path.pop()
                path[-1][1].append((last[len(path) - 1], self._state(*done)))

        for word in words:
            same = len(commonprefix((last, word)))
            close(same)
            path += [[False, []] for _ in range(len(word) - same)]
            path[-1][0] = True
            last = word
        close(0)
        return self._state(*path[0])

    def _endings(self, one: int, other: int) -> list[str]:
        """What both states accept."""
        key = (min(one, other), max(one, other))
        if key not in self._common:
            self._common[key] = ["".join(letters) for letters, a, b in self._walk(one, other)
                                 if self._states[a][0] and self._states[b][0]]
        return self._common[key]

    def _walk(self, one: int, other: int, useful: list[bool] | None = None) -> Iterator[tuple[list[str], int, int]]:
        """All pairs of states that the same letters lead to, with these letters."""
        letters: list[str] = []
        left = [(one, other, 0, "")]
        while left:
            one, other, depth, letter = left.pop()
            del letters[depth:]
            letters.append(letter)
            yield letters, one, other
            arcs, others = self._states[one][1], self._states[other][1]
            left += [(arcs[c], others[c], depth + 1, c) for c in arcs
                     if c in others and (useful is None or useful[arcs[c]])]

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one letter. No later state may exist yet."""
        edits, useful = [], []
        for _, arcs in self._states:
            own = [(c + rest, d + rest) for (c, s), (d, t) in combinations(arcs.items(), 2)
                   for rest in self._endings(s, t)]
            edits.append(own)
            useful.append(bool(own) or any(useful[s] for s in arcs.values()))
        for letters, state, _ in self._walk(start, start, useful):
            if edits[state]:
                begin = "".join(letters)
                for one, other in edits[state]:
                    yield begin + one, begin + other

    def inserted(self, shorter: int, longer: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word of one state and the same with one letter more of the other.

        The letter counts as inserted in the last possible place; without ``at_end``, pairs for
        which that is the end are left out.
        """
        for letters, one, other in self._walk(shorter, longer):
            for c, state in self._states[other][1].items():
                for rest in self._endings(one, state):
                    if rest[:1] != c and (rest or at_end):
                        begin = "".join(letters)
                        yield begin + rest, begin + c + rest


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair of near words, from groups of words by the part in which they may differ."""
    names = ("word", "n", "near", "near_n")
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for groups in batches:
        for before, after, short, long in zip(*(groups[c] for c in ("before", "after", "short", "long")), strict=True):
            before, after = before.as_py(), after.as_py()
            short, long = ({w["free"]: w["n"] for w in words.as_py()} for words in (short, long))
            machine = Acceptor()
            start = machine.add(sorted(short))
            for a, b in machine.replaced(start):
                rows.append((before + a + after, short[a], before + b + after, short[b]))
            for a, b in machine.inserted(start, machine.add(sorted(long)), at_end=not after):
                rows.append((before + a + after, short[a], before + b + after, long[b]))
                if len(rows) >= PAIRS_AT_ONCE:
                    yield batch()
                    rows.clear()
            if len(rows) >= PAIRS_AT_ONCE:
                yield batch()
                rows.clear()
    yield batch()


def _halved(groups: DataFrame) -> DataFrame:
    """Puts each word into two smaller groups: by the first and by the second half of its free part."""
    free = F.col("size") - F.length("before") - F.length("after")
    first = F.floor(free / 2).cast("int")
    last = (free - first).cast("int")
    rest = (F.length("free") - last).cast("int")
    halves = F.array(
        F.struct(F.concat("before", F.substring("free", F.lit(1), first)).alias("before"),
                 F.substring("free", first + 1, F.length("free")).alias("free"), F.col("after").alias("after")),
        F.struct(F.col("before").alias("before"), F.substring("free", F.lit(1), rest).alias("free"),
                 F.concat(F.substring("free", rest + 1, last), "after").alias("after")))
    return groups.select("size", "n", F.inline(F.when(free > 1, halves).otherwise(
        F.array(F.struct("before", "free", "after")))))


def near_words(words: DataFrame, most: int = MOST_IN_GROUP) -> DataFrame:
    """Every pair of words exactly one inserted, deleted or replaced letter apart, once.

    ``words`` has distinct texts ``word`` and counts ``n``; the pairs have ``word, n, near, near_n``.
    """
    size = F.length("word")
    entries = words.where(size > 0).select(F.explode(F.array(size, size - 1)).alias("size"), "n", F.lit("").alias("before"),
                                           F.col("word").alias("free"), F.lit("").alias("after"))
    waiting, ready = _halved(entries), []
    while True:
        large = written(waiting.groupBy(*_GROUP).count().where(
            (F.col("count") > most) & (F.col("size") - F.length("before") - F.length("after") > 1)).drop("count"))
        if large.isEmpty():
            break
        ready.append(waiting.join(large, list(_GROUP), "left_anti"))
        waiting = _halved(waiting.join(large, list(_GROUP), "left_semi"))
    for part in ready:
        waiting = waiting.unionByName(part)
    longer = F.length("before") + F.length("free") + F.length("after") > F.col("size")
    entry = F.struct("free", "n")
    groups = waiting.groupBy(*_GROUP).agg(F.collect_list(F.when(~longer, entry)).alias("short"),
                                          F.collect_list(F.when(longer, entry)).alias("long"))
    return groups.where((F.size("short") > 0) & (F.size("short") + F.size("long") > 1)).mapInArrow(
        _near_pairs, "word string, n bigint, near string, near_n bigint")


def variants(words: DataFrame, ratio: int = 10, most: int = MOST_IN_GROUP) -> DataFrame:
    """The common form of each word: ``word, form, root, n, n_near, form_n``.

    ``words`` has texts ``word`` and counts ``n``; those of a repeated word add up, null words are left
    out, and other columns aren't used. ``n_near`` counts the words one letter apart. The most
    frequent of them is the word's ``form`` if it is ``ratio`` times as frequent as the word itself;
    of equally frequent ones the first in code-point order. ``root`` follows forms to the last one.
    """
    words = written(words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n")))
    pairs = near_words(words, most)
    both = pairs.select(F.inline(F.array(
        F.struct("word", (-F.col("near_n")).alias("order"), "near"),
        F.struct(F.col("near").alias("word"), (-F.col("n")).alias("order"), F.col("word").alias("near")))))
    found = both.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct("order", "near")).alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    formed = written(words.join(found, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")))
    roots = follow(formed.where("form is not null").select(F.col("word").alias("id"), F.col("form").alias("root")))
    return formed.join(roots.withColumnRenamed("id", "word"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
