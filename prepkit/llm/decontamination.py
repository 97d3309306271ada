"""Benchmark passages in training texts, copied exactly or with edits.

Short word sequences of the test items are looked up in every text. Where one occurs and the
passage around it has enough of the item's words, the passage is aligned with the whole item by
the Smith-Waterman method over words, so that changed, missing and added words cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.flat_text import Fingerprints, FlatText, flat_texts

SEED_WORDS = 3
# A word that differs, is missing or is added costs a third of what an equal word gains.
EDIT_COST = 1 / 3
# Bits of the table that most words of the corpus fail at once.
_SIEVE_BITS = 20

# Only letters and digits make words, so that punctuation and mark-up don't hide a copy.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _words(text: FlatText) -> tuple[np.ndarray, ...]:
    starts, ends, first = text.words(_BETWEEN)
    return text.fingerprints().of(starts, ends), starts, ends, first


def _sequences(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence of seed length within a row: its fingerprint and first word."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(row[:len(row) - SEED_WORDS + 1] == row[SEED_WORDS - 1:])
    return Fingerprints(words).all_of(SEED_WORDS)[at], at


class Items:
    """A bounded block of test items: their words, and the sequences to look for."""

    def __init__(self, texts: list[str]):
        lowered = pc.utf8_lower(pa.array(texts, pa.string()))
        self.words, seeds, items, places = [], [], [], []
        for text in flat_texts(lowered):
            words, _, _, first = _words(text)
            prints, at = _sequences(words, first)
            row = np.searchsorted(first, at, side="right") - 1
            seeds.append(prints)
            items.append(row + text.first)
            places.append(at - first[row])
            self.words += np.split(words, first[1:-1])
        order = np.argsort(np.concatenate(seeds), kind="stable")
        self.seeds, self.item, self.place = (np.concatenate(x)[order] for x in (seeds, items, places))
        self._sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
        self._sieve[self.seeds >> np.uint64(64 - _SIEVE_BITS)] = True
        self.word_lists = [words.tolist() for words in self.words]

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where sequences occur: first word in the texts, and the range of equal seeds."""
        prints, at = _sequences(words, first)
        near = np.flatnonzero(self._sieve[prints >> np.uint64(64 - _SIEVE_BITS)])
        low = np.searchsorted(self.seeds, prints[near], side="left")
        high = np.searchsorted(self.seeds, prints[near], side="right")
        hit = high > low
        return at[near[hit]], low[hit], high[hit]


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score, first and last word.

    Both are matrices of word fingerprints, a pair in each line; 0 fills up items and 1
    passages. The alignment is worked out for all pairs at once, along anti-diagonals.
    """
    n, height = items.shape
    width = passages.shape[1]
    score = np.zeros((3, n, height + 1))
    begin = np.zeros((3, n, height + 1), dtype=np.int64)
    best, first, last = np.zeros(n), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for diagonal in range(2, height + width + 1):
        now, before, earlier = diagonal % 3, (diagonal - 1) % 3, (diagonal - 2) % 3
        score[now] = 0
        i = np.arange(max(1, diagonal - width), min(height, diagonal - 1) + 1)
        j = diagonal - i
        equal = items[:, i - 1] == passages[:, j - 1]
        top = score[earlier][:, i - 1] + np.where(equal, 1.0, -EDIT_COST)
        start = np.where(score[earlier][:, i - 1] > 0, begin[earlier][:, i - 1], j - 1)
        for gap in (i - 1, i):
            other = score[before][:, gap] - EDIT_COST
            start = np.where(other > top, begin[before][:, gap], start)
            top = np.maximum(top, other)
        score[now][:, i] = np.maximum(top, 0)
        begin[now][:, i] = start
        place = top.argmax(axis=1)
        reached = top[np.arange(n), place]
        better = reached > best
        best[better] = reached[better]
        first[better] = start[np.arange(n), place][better]
        last[better] = j[place][better] - 1
    return best, first, last


def _passages(items: Items, least: float, words: np.ndarray,
              first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, and range of words for each place where an item may have been copied.

    Passages that have too few of an item's words for a similarity of ``least`` are left out.
    """
    at, low, high = items.find(words, first)
    repeats = high - low
    seed = np.repeat(low, repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    at = np.repeat(at, repeats)
    row, item = np.searchsorted(first, at, side="right") - 1, items.item[seed]
    begin = at - items.place[seed]
    order = np.lexsort((begin, item, row))
    last: tuple[int, int, int] | None = None
    for r, i, b in zip(row[order].tolist(), item[order].tolist(), begin[order].tolist(), strict=True):
        size = len(items.words[i])
        # Places that differ by a few words are one copy with edits.
        if last and last[:2] == (r, i) and b - last[2] <= size // 4:
            continue
        last = (r, i, b)
        # As many words as a copy can have besides the item's own.
        added = int((1 - least) / EDIT_COST * size) + 1
        start, end = max(int(first[r]), b - added), min(int(first[r + 1]), b + size + size // 4 + added)
        if sum(map(set(words[start:end].tolist()).__contains__, items.word_lists[i])) >= least * size:
            yield r, i, start, end


def _overlaps(items: Items, least: float, texts: pa.Array) -> list[list[dict]]:
    """For each text, the items that it holds a copy of."""
    out: list[dict[int, dict]] = [{} for _ in range(len(texts))]
    found = []
    for text in flat_texts(pc.utf8_lower(texts)):
        words, starts, ends, first = _words(text)
        for row, item, a, b in _passages(items, least, words, first):
            base = int(text.bounds[row])
            found.append((text.first + row, item, words[a:b], starts[a:b] - base, ends[a:b] - base))
    found.sort(key=lambda x: len(items.words[x[1]]))
    for k in range(0, len(found), 1000):
        part = found[k:k + 1000]
        left = np.zeros((len(part), max(len(items.words[x[1]]) for x in part)), dtype=np.uint64)
        right = np.ones((len(part), max(len(x[2]) for x in part)), dtype=np.uint64)
        for line, (_, item, words, _, _) in enumerate(part):
            left[line, :len(items.words[item])] = items.words[item]
            right[line, :len(words)] = words
        for (row, item, _, starts, ends), score, a, b in zip(part, *align(left, right), strict=True):
            similarity = float(score) / len(items.words[item])
            if similarity >= least and similarity > out[row].get(item, {"similarity": 0})["similarity"]:
                out[row][item] = {"item": item, "similarity": similarity, "start": int(starts[a]), "end": int(ends[b])}
    return [sorted(x.values(), key=lambda o: o["item"]) for x in out]


def _copies_in(items: Broadcast, keys: list[str], least: float):
    def copies(texts: pa.Array) -> pa.Array:
        found = [[o | {"item": keys[o["item"]]} for o in own] for own in _overlaps(items.value, least, texts)]
        return pa.array(found, pa.list_(pa.struct(
            [("item", pa.string()), ("similarity", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])))
    return copies


def with_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                  item_key: str = "item_id", similarity: float = 0.75,
                  block_items: int = 20_000) -> DataFrame:
    """Adds ``overlaps``: the test items that each text copies, as an array of structs.

    Fields: ``item``, the item's key; ``similarity``, the alignment score over the item's number
    of words, 1 for an exact copy and 0.75 with a bit under a fifth of the words changed; ``start``
    and ``end``, the passage's bytes in the lower-cased text. Case and punctuation don't count.
    A copy is found if it has three successive words of the item.

    Items are worked on in blocks of about ``block_items``, each of which every task holds. Null
    texts and items of fewer than three words match nothing; an item that occurs several times
    in a text gives its best copy. A column already named ``overlaps`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_key).alias("key"), F.col(item_text).alias("text")) \
        .where("key is not null and text is not null")
    kind = items.schema["key"].dataType.simpleString()
    blocks = max(1, -(-items.count() // block_items))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select(
            F.col("key").cast("string"), "text").distinct().orderBy("key", "text").collect()
        if not own:
            continue
        known = Items([r.text for r in own])
        copies = F.arrow_udf(_copies_in(context.broadcast(known), [r.key for r in own], similarity),
                             "array<struct<item:string,similarity:double,start:int,end:int>>")
        found.append(copies(text))
    shape = f"array<struct<item:{kind},similarity:double,start:int,end:int>>"
    return docs.withColumn("overlaps", (F.concat(*found) if found else F.array()).cast(shape))


def overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
             **options) -> DataFrame:
    """One row per text and copied test item; see :func:`with_overlaps` for the columns.

    Rows with equal keys each give their own rows.
    """
    return (with_overlaps(docs, benchmark, item_key=item_key, **options)
            .select(F.col(key).alias("key"), F.explode("overlaps").alias("o"))
            .select(F.col("key").alias(key), F.col("o.item").alias(item_key), "o.similarity", "o.start", "o.end"))
