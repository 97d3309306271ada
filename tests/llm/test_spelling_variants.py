"""Spelling variants against a comparison of all pairs. The words are made up for the test."""

from __future__ import annotations

import random

import pytest

from prepkit.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("most", [20_000, 6])
def test_forms_and_roots_equal_a_comparison_of_all_pairs(spark, most):
    rng = random.Random(5)
    words = {"a", "b", "ab", "ba", "aab", "aaab", "aabb", "é", "z" * 3000, "z" * 3001, "z" * 2999 + "y"}
    words |= {"".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))) for _ in range(250)}
    counts = {w: 10 ** rng.randrange(5) for w in sorted(words)}
    near = {w: [o for o in words if _near(w, o)] for w in words}

    def form(w: str) -> str | None:
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        return best if best is not None and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        while (onward := form(w)) is not None:
            w = onward
        return w

    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 7, 1)]
    table = spark.createDataFrame(rows, "word string, n long, form int").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling_variants.variants(table, most=most).collect()}
    assert got == {w: (form(w), root(w), n, len(near[w]), counts.get(form(w))) for w, n in counts.items()}


def test_repeated_words_add_up_and_empty_tables_stay_empty(spark):
    table = spark.createDataFrame([("letter", 30), ("letter", 20), ("leter", 5), ("", 3)], "word string, n long")
    got = {r.word: (r.root, r.n) for r in spelling_variants.variants(table).collect()}
    assert got == {"letter": ("letter", 50), "leter": ("letter", 5), "": ("", 3)}
    assert spelling_variants.variants(table.where("false")).count() == 0
