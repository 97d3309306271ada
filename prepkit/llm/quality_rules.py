"""Quality rules learned from labelled texts: an ordered list of readable conditions.

Each text is described by counts of its words, symbols and repeats. Sequential covering
turns labelled counts into rules: grow a conjunction of thresholds that singles out poor
texts, prune it on held-back rows, put aside what it covers, and start the next rule. The
rules become one Spark conditional expression, which users can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.flat_text import Fingerprints, FlatText, flat_texts, repeats_in_rows

WINDOW_WORDS = 8

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[ord("A"):ord("Z") + 1] = 1
_MARK = np.zeros(256, dtype=np.int64)
_MARK[list(b"!?.,;:")] = 1
_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[list(b"0123456789")] = 1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_marks", "n_digits", "n_same_as_last")


def _per_row(text: FlatText, flags: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][text.bounds])


def count_texts(text: FlatText) -> dict[str, np.ndarray]:
    """The counts of every text; see :func:`with_counts`."""
    data, prints = text.data, text.fingerprints()
    starts, ends, first = text.words()
    n_words = np.diff(first)
    row = np.repeat(np.arange(text.rows), n_words)
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    in_words = np.r_[0, np.cumsum(points[ends] - points[starts])]
    words = prints.of(starts, ends)

    # Words covered by a window of eight that occurs again in the same text.
    at = np.flatnonzero(first[1:][row] - np.arange(len(words)) >= WINDOW_WORDS)
    twice, _ = repeats_in_rows(row[at], Fingerprints(words).of(at, at + WINDOW_WORDS))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + WINDOW_WORDS] -= 1
    covered = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)]

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.r_[text.bounds[:-1], breaks + 1], kind="stable")
    line_row = np.sort(np.r_[np.arange(text.rows), text.row_of(breaks)], kind="stable")
    line_end = np.sort(np.r_[breaks, text.bounds[1:]], kind="stable")
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_row, line_start, line_end = line_row[has_word], line_start[has_word], line_end[has_word]
    _, later = repeats_in_rows(line_row, prints.of(line_start, line_end))

    same = np.r_[False, (words[1:] == words[:-1]) & (row[1:] == row[:-1])] if len(words) else words > 0
    return {
        "n_words": n_words,
        "word_chars": np.diff(in_words[first]),
        "n_symbols": _per_row(text, _SYMBOL[data]),
        "n_dup_lines": np.bincount(line_row[later], minlength=text.rows),
        "n_repeat_words": np.diff(covered[first]),
        "n_lines": np.bincount(line_row, minlength=text.rows),
        "n_upper": _per_row(text, _UPPER[data]),
        "n_marks": _per_row(text, _MARK[data]),
        "n_digits": _per_row(text, _DIGIT[data]),
        "n_same_as_last": np.bincount(row[same], minlength=text.rows),
    }


def _counts_of(texts: pa.Array) -> pa.Array:
    parts = [count_texts(t) for t in flat_texts(texts)]
    columns = [np.concatenate([p[c] for p in parts] or [[]]).astype(np.int64) for c in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(COUNTS))


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that rules are made of, over whole texts.

    Words are runs without ASCII white space. ``word_chars``: code points in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier line; ``n_repeat_words``: words in
    eight-word windows that occur twice or more in the text; ``n_upper``, ``n_marks``,
    ``n_digits``: ASCII capitals, punctuation and digits; ``n_same_as_last``: words equal to
    the one before. A null text has only zeros. Columns already so named are replaced.
    """
    found = F.arrow_udf(_counts_of, ", ".join(f"{c} bigint" for c in COUNTS))(F.col(text))
    return df.withColumns({c: found[c] for c in COUNTS})


def measures() -> dict[str, Column]:
    """The rates that rules test, from the columns of :func:`with_counts`."""
    def per(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbol_rate": per("n_symbols", "word_chars"),
        "dup_line_rate": per("n_dup_lines", "n_lines"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "upper_rate": per("n_upper", "word_chars"),
        "mark_rate": per("n_marks", "n_words"),
        "digit_rate": per("n_digits", "word_chars"),
        "same_word_rate": per("n_same_as_last", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        value = rows[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def column(self, by_name: dict[str, Column]) -> Column:
        value = by_name[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _limits(values: np.ndarray) -> np.ndarray:
    """Thresholds to try: midway between a quantile and the next larger value."""
    distinct = np.unique(values)
    at = np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, 41), method="lower"))
    return np.unique((distinct[at] + distinct[np.minimum(at + 1, len(distinct) - 1)]) / 2)


def _plain(rule: Rule) -> Rule:
    """The same rule without thresholds that a later one on the same side makes needless."""
    last = {(c.measure, c.above): c for c in rule}
    return tuple(last.values())


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, most: int) -> Rule:
    """Adds the threshold of the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(poor), dtype=bool)
    while len(rule) < most and (inside & ~poor).any():
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        best, gain = None, 1e-9
        for name, values in rows.items():
            own = values[inside]
            for limit in _limits(own):
                below = own <= limit
                for above, chosen in ((False, below), (True, ~below)):
                    a = (chosen & poor[inside]).sum()
                    b = chosen.sum() - a
                    if a and (g := a * (np.log2(a / (a + b)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(limit)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95,
                most_rules: int = 12, most_conditions: int = 4, seed: int = 7) -> list[Rule]:
    """An ordered list of rules for poor texts, from labelled measures.

    Two thirds of the rows grow a rule, the others prune it. A rule enters the list if at
    least ``precision`` of what it covers is poor among both. Without poor rows, or
    without any rule so precise, the list is empty.
    """
    left = np.ones(len(poor), dtype=bool)
    growing = np.random.default_rng(seed).random(len(poor)) < 2 / 3
    rules: list[Rule] = []
    while len(rules) < most_rules and (left & growing & poor).any():
        here = left & growing
        rule = _grow({k: v[here] for k, v in rows.items()}, poor[here], most_conditions)

        def worth(r: Rule, where: np.ndarray) -> tuple[float, int]:
            inside = _covers(r, rows, len(poor)) & where
            return (inside & poor).sum() / max(1, inside.sum()), int((inside & poor).sum())

        cuts = [rule[:k] for k in range(1, len(rule) + 1)]
        exact = [r for r in cuts if worth(r, left & ~growing)[0] >= precision
                 and worth(r, here)[0] >= precision]
        if not exact:
            break
        rule = max(exact, key=lambda r: (worth(r, left & ~growing)[1], -len(r)))
        rules.append(_plain(rule))
        left &= ~_covers(rule, rows, len(poor))
    return rules


def train(labelled: DataFrame, good: str = "quality", key: str = "doc_id",
          most_rows: int = 50_000, **options) -> list[Rule]:
    """Learns rules from rows that have the counts and a label ``good`` (0 or 1).

    About ``most_rows`` of them are used, chosen by a hash of ``key``; rows with a null label
    or key are not.
    """
    rows = labelled.where(F.col(good).isNotNull() & F.col(key).isNotNull())
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    named = measures()
    chosen = (rows.where(draw < most_rows / max(total, 1))
              .select(*[c.alias(k) for k, c in named.items()], (F.col(good) == 0).alias("poor"))
              .orderBy(*named, "poor").toPandas())
    return learn_rules({k: chosen[k].to_numpy(dtype=float) for k in named},
                       chosen["poor"].to_numpy(dtype=bool), **options)


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a column: false from the first rule that holds, else true."""
    by_name, out = measures(), None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test &= condition.column(by_name)
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)
