"""Repeated passages, near copies, benchmark copies and components against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from prepkit.llm import decontamination, near_duplicates, repeated_passages
from prepkit.operators.graph import components, merged


def _without_repeats(texts: list[str | None], size: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if counts[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        out.append(bytes(c for c, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("in_task", [2, 256])
def test_repeated_strings_are_removed_to_the_byte(spark, odd_texts, monkeypatch, in_task):
    monkeypatch.setattr(repeated_passages, "PHRASES_IN_TASK", in_task)
    rng = random.Random(in_task)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdé fgh") for _ in range(n))

    passages = [noise(rng.randrange(150, 700)) for _ in range(8)]
    texts = [*odd_texts, "a" * 199, "b" * 200, "ab" * 300]
    for _ in range(80):
        p = rng.choice(passages)
        texts.append(noise(rng.randrange(200)) + p[rng.randrange(50):len(p) - rng.randrange(50)] + noise(40))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    want = _without_repeats(texts, 200)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert bytes(got[i].kept) == want[i]
        assert len(data) - sum(s.end - s.start for s in got[i].spans) == len(want[i])


def _shingles(text: str | None) -> frozenset:
    low = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall("[^\x20\x09-\x0D]+", low)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_of_near_copies_equal_brute_force(spark, odd_texts):
    rng = random.Random(9)
    bases = [[f"w{rng.randrange(5000)}" for _ in range(rng.randrange(3, 200))] for _ in range(25)]
    texts = list(odd_texts)
    for _ in range(250):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
        texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, node_size=16).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_every_copy_of_a_much_edited_original_is_found(spark):
    # Made up for the test: the copies resemble the original, but hardly each other.
    rng = random.Random(12)
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for i in range(400):
        words = list(original)
        for place in range(5):
            words[20 + 40 * place + rng.randrange(-15, 15)] = f"x{i}_{place}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = near_duplicates.near_duplicates(docs, node_size=16, depth=2)
    assert [r.doc_id for r in got.where("kept").collect()] == [0]


@pytest.mark.parametrize("two_blocks", [False, True])
def test_a_task_returns_fewer_links_than_members(two_blocks):
    # Made up for the test: all sets resemble each other, and about a third of the pairs are linked.
    rng = random.Random(6)
    sets = [sorted({*range(70), *rng.sample(range(100, 130), rng.randrange(12, 24))}) for _ in range(90)]
    label = [i % 40 for i in range(90)]
    right = [two_blocks and i >= 50 for i in range(90)]
    keys = [i.to_bytes(2, "big") for i in range(90)]
    members = pa.table({
        "set_key": keys, "shingles": [np.array(x, dtype=np.uint64).tobytes() for x in sets],
        "label": pa.array([bytes([x]) for x in label]), "root": pa.array(keys), "right": right})
    got = near_duplicates._joined(members).to_pylist()
    assert 0 < len(got) < 90

    def groups(links) -> list[int]:
        group = list(range(90))
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        return group

    links = [(i, j) for i in range(90) for j in range(i) if label[i] != label[j] and (not two_blocks or right[i] != right[j])
             and 100 * len({*sets[i]} & {*sets[j]}) >= 75 * len({*sets[i]} | {*sets[j]})]
    assert groups((int.from_bytes(r["a"], "big"), int.from_bytes(r["b"], "big")) for r in got) == groups(links)


def test_more_trees_do_not_pair_a_large_group_again(spark):
    # Made up for the test: all sets have nine tenths of their tokens in common.
    rng = random.Random(8)
    sets = spark.createDataFrame(
        [(i.to_bytes(2, "big"), [1000 + i if rng.random() < 0.1 else t for t in range(near_duplicates.TOKENS)])
         for i in range(600)], "set_key binary, tokens array<int>")
    few, many = (near_duplicates.candidates(sets, trees, 64, 2)[0].count() for trees in (4, 16))
    assert 600 <= few <= many < 2 * few


def test_more_links_merge_groups(spark):
    first, more = [(1, 2), (3, 4), (5, 6), (7, 8)], [(4, 2), (6, 9), (10, 11), (1, 2)]
    one, other = (spark.createDataFrame(x, "a long, b long") for x in (first, more))
    got = merged(components(one), other).collect()
    assert sorted(got) == sorted(components(one.union(other)).collect())


def test_missing_and_repeated_keys_and_empty_tables(odd_docs, no_docs):
    assert near_duplicates.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert repeated_passages.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_exact_and_edited_benchmark_items_are_found(spark, odd_docs, no_docs):
    rng = random.Random(2)
    def word() -> str:
        return "".join(rng.choice("abcdefgh") for _ in range(5))

    items = [(i, " ".join(word() for _ in range(30))) for i in range(20)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    texts = []
    for i, text in items:
        words = text.split()
        for place in (5, 14, 23):
            words[place] = "edit"
        texts += [(i, "Before it. " + text.upper().replace(" ", ", ") + " After."), (100 + i, "x y " + " ".join(words)),
                  (200 + i, " ".join(word() for _ in range(60)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = decontamination.overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(d, i) for i, _ in items for d in (i, 100 + i)}
    assert all((r.similarity == 1) == (r.doc_id < 100) for r in got)
    assert decontamination.overlaps(odd_docs, benchmark).count() == 0
    assert decontamination.overlaps(no_docs, benchmark).count() == 0
    assert decontamination.overlaps(docs, benchmark.where("false")).count() == 0


def test_copies_with_few_sequences_left_are_found(spark):
    # Made up for the test: changed and added words break most sequences of the item.
    items = [[f"{name}{i}" for i in range(size)] for name, size in (("a", 17), ("b", 22), ("c", 30))]
    changed = [{3, 7, 11}, {3, 7, 11, 15}]
    copies = [" ".join("edit" if i in places else w for i, w in enumerate(words))
              for words, places in zip(items[:2], changed, strict=True)]
    copies.append(" ".join(w + " more" * (i % 3 == 1 and i < 27) for i, w in enumerate(items[2])))
    docs = spark.createDataFrame(
        [*enumerate(copies), *((10 + i, " ".join(words[:9])) for i, words in enumerate(items))], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 2) for r in decontamination.overlaps(docs, benchmark).collect()}
    assert got == {(0, 0): 0.76, (1, 1): 0.76, (2, 2): 0.9}
