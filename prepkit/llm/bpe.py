"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Words of many texts are merged together: their symbols lie in one flat array, each round
finds the lowest-ranked pair of every word by binary search over the sorted pair keys, and
merges all of these pairs at once. A word that was met before is looked up instead.

The vocabulary file is the JSON format of the ``tokenizers`` library for a byte-level BPE
that lower-cases, drops white space and marks word ends. Results equal that library's for
``encode(text, add_special_tokens=False)`` and ``decode(ids, skip_special_tokens=False)``.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words whose ids each Python worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 300_000
# Characters of text, and ids, that a worker takes apart at a time.
TEXT_CHUNK, ID_CHUNK = 1 << 20, 1 << 20

# str.split() also splits at these four, which are not white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordEncoder:
    """Ids of words, remembered between calls, from the text of a vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pattern = regex.compile(splitter["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}") + r"|[\n\r]")
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")"
        ) if self._special else None
        letters = byte_letters()
        self._inner = np.array([vocab[c] for c in letters])
        self._final = np.array([vocab[c + suffix] for c in letters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._width = len(vocab)
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in merges])
        self._merged = np.array([vocab[a + b] for a, b in merges])
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._starts = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._ranks[at], _NO_RANK)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of all words; returns the ids and how many each word has."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), _NO_RANK)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._pair_ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            ended = best == _NO_RANK
            if 2 * ended.sum() >= len(ended):
                out = np.repeat(ended, sizes)
                done.append((word[out], symbols[out]))
                symbols, word, rank = symbols[~out], word[~out], rank[~out]
                continue
            at = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank != _NO_RANK))
            # In a run such as "aaaa" the pairs overlap: from the left, every other one merges.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self._merged[rank[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at -= np.arange(len(at))
            changed = np.zeros(len(symbols), dtype=bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            near = np.flatnonzero(changed)
            rank[near] = _NO_RANK
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._pair_ranks(symbols[near], symbols[near + 1])
        if not done:
            return np.zeros(0, dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(lengths))

    def _learn(self, chunks: list[str]) -> None:
        """Remembers the ids of chunks of text that hold no white space."""
        # Line ends part the chunks and carriage returns stand for special tokens.
        text, special = "\n".join(chunks) + "\n", []
        if self._special_pattern:
            special = [self._special[t] for t in self._special_pattern.findall(text)]
            text = self._special_pattern.sub("\r", text) if special else text
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # The byte 0xFF, which UTF-8 never uses, follows each word.
        words = "\udcff".join([*self._pattern.findall(text), ""]).encode("utf-8", "surrogateescape")
        data = np.frombuffer(words, dtype=np.uint8)
        ends = np.flatnonzero(data == 0xFF)
        head = data[np.r_[0, ends[:-1] + 1]]
        chunk_ends, specials = np.flatnonzero(head == 0x0A), np.flatnonzero(head == 0x0D)
        plain = (head != 0x0A) & (head != 0x0D)
        lengths = np.diff(np.r_[-1, ends]) - 1
        symbols = self._inner[data]
        symbols[ends - 1] = self._final[data[ends - 1]]
        symbols = symbols[(data != 0xFF) & np.repeat(plain, lengths + 1)]
        ids, plain_counts = self.merge(symbols, lengths[plain])
        counts = np.zeros(len(head), dtype=np.int64)
        counts[plain] = plain_counts
        if special:
            ids = np.insert(ids, (np.cumsum(counts) - counts)[specials], special)
            counts[specials] = 1
        totals = np.cumsum(counts)[chunk_ends]
        self._slots.update(zip(chunks, range(len(self._slots), len(self._slots) + len(chunks)),
                               strict=True))
        self._starts = np.r_[self._starts, len(self._ids) + totals]
        self._ids = np.r_[self._ids, ids.astype(np.int32)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        split = [[] if not t else _WHITE_SPACE.split(t) if _SEPARATORS.search(t) else t.split()
                 for t in texts]
        chunks = [c for own in split for c in own]
        if len(self._slots) > REMEMBERED_WORDS:
            self._forget()
        if new := list(set(chunks).difference(self._slots)):
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        starts = self._starts[slots]
        sizes = self._starts[slots + 1] - starts
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.r_[0, np.cumsum([len(own) for own in split])].astype(np.int64)])


_encoders: dict[int, WordEncoder] = {}


def _definition(spark: SparkSession, vocabulary_file: str):
    """The vocabulary file's text, read once by the driver: a few MB, whatever the corpus."""
    with open(vocabulary_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(df: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text as an array column.

    A null or empty text, or one of white space only, has no ids (an empty array). Rows are
    independent of each other; a column already named ``ids`` is replaced.
    """
    definition = _definition(df.sparkSession, vocabulary_file)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        key = hash(definition.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(definition.value)
        parts, rows, size = [], [], 0
        counts: list[np.ndarray] = [np.zeros(1, dtype=np.int64)]
        for i, value in enumerate(texts, 1):
            rows.append(value.as_py())
            size += len(rows[-1] or "")
            if size >= TEXT_CHUNK or i == len(texts):
                own, n = _encoders[key].encode(rows)
                parts.append(own)
                counts.append(n)
                rows, size = [], 0
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return df.withColumn(ids, ids_of(F.col(text)))


def decode(df: DataFrame, vocabulary_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that token ids stand for: the tokens, joined by one space.

    The vocabulary has no decoder of its own, so tokens keep their byte letters and word-end
    marks. Null ids or an empty array give an empty text; an id outside the vocabulary is
    left out. A column already named ``text`` is replaced.
    """
    definition = _definition(df.sparkSession, vocabulary_file)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        tokens = _tokens(definition.value)
        if lists.null_count:
            lists = pc.if_else(lists.is_valid(), lists, pa.scalar([], lists.type))
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        out, first = [], 0
        while first < len(lists):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + ID_CHUNK, side="right")))
            part = lists.slice(first, last - first)
            known = part.flatten()
            bounds = np.r_[before, ends[first:last]] - before
            valid = pc.fill_null(pc.and_(pc.greater_equal(known, 0), pc.less(known, len(tokens))), False)
            if not pc.all(valid).as_py() and len(known):
                bounds = np.r_[0, np.cumsum(valid.to_numpy(zero_copy_only=False))][bounds]
                known = known.filter(valid)
            words = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), tokens.take(known))
            out.append(pc.binary_join(words, " "))
            first = last
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return df.withColumn(text, text_of(F.col(ids)))


_token_lists: dict[int, pa.Array] = {}


def _tokens(definition: str) -> pa.Array:
    key = hash(definition)
    if key not in _token_lists:
        spec = json.loads(definition)
        by_id = {i: t for t, i in spec["model"]["vocab"].items()}
        by_id |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        _token_lists[key] = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])
    return _token_lists[key]
