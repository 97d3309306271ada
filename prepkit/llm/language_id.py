"""Language identification by unigram pieces, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary. The probability of
a word is the sum, over every way to cut it into pieces, of the product of their
probabilities; a forward pass along the word computes it. The piece probabilities are
learned by expectation maximisation from labelled texts, and a text gets the language that
makes all of its words together most probable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORD_START = "▁"
# Letters of a word that are segmented together; a longer word is cut after so many.
WORD_LETTERS = 32
# Words whose scores each Python worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 300_000
TEXT_CHUNK = 1 << 20

# Lines of letters that a forward pass takes at once.
LINES_AT_ONCE = 5_000

_WORDS = regex.compile(r"\p{L}+|\n")
# Probability of a letter that the training texts lack: equal for all languages.
_UNKNOWN = 1e-7


def public_pieces(model_file: str, max_letters: int = 5) -> list[str]:
    """Lower-case pieces of a sentencepiece vocabulary with up to ``max_letters`` letters.

    The mark of a word's start is kept and doesn't count as a letter.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [p for p in pieces if (s := p.removeprefix(WORD_START)) and len(s) <= max_letters
            and s.isalpha() and s == s.lower()]


@dataclass
class Lattice:
    """All pieces as a tree of letters, over the letters of the training words."""

    letter_of: np.ndarray  # code point -> letter number; 0 for unknown letters
    following: np.ndarray  # tree node, letter number -> next node; 0 for none
    piece_at: np.ndarray  # tree node -> piece number; the last number stands for no piece
    depth: int

    @classmethod
    def of(cls, pieces: Iterable[str], letters: Iterable[str]) -> Lattice:
        alphabet = sorted({WORD_START, *letters})
        number = {c: i for i, c in enumerate(alphabet, 1)}
        kept = sorted({*alphabet, *(p for p in pieces if all(c in number for c in p))})
        nodes = {p[:k]: 0 for p in kept for k in range(1, len(p) + 1)}
        nodes = {p: i for i, p in enumerate(nodes, 2)}
        letter_of = np.zeros(0x110000, dtype=np.int16)
        letter_of[[ord(c) for c in alphabet]] = range(1, len(alphabet) + 1)
        following = np.zeros((len(nodes) + 2, len(alphabet) + 1), dtype=np.int32)
        piece_at = np.full(len(nodes) + 2, len(kept), dtype=np.int32)
        for p, i in nodes.items():
            following[nodes.get(p[:-1], 1), number[p[-1]]] = i
        for i, p in enumerate(kept):
            piece_at[nodes[p]] = i
        return cls(letter_of, following, piece_at, max(map(len, kept)))

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' letters in lines of ``WORD_LETTERS``, from the longest line to the shortest.

        Each word begins with the start mark, and a long one goes on in the next line. Returns
        the word that each line belongs to, the lines' lengths, and a matrix of letters.
        """
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lines = sizes // WORD_LETTERS + 1
        first = np.cumsum(lines) - lines
        place = np.arange(1, len(codes) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        line = np.repeat(first, sizes) + place // WORD_LETTERS
        letters = np.zeros((int(lines.sum()), WORD_LETTERS), dtype=np.int16)
        letters[first, 0] = self.letter_of[ord(WORD_START)]
        letters[line, place % WORD_LETTERS] = self.letter_of[codes]
        lengths = np.bincount(line, minlength=len(letters))
        lengths[first] += 1
        order = np.argsort(-lengths, kind="stable")
        return np.repeat(np.arange(len(words)), lines)[order], lengths[order], letters[order]

    def pieces(self, letters: np.ndarray) -> np.ndarray:
        """The piece of each length that starts at each letter, by length, line and start."""
        n, width = letters.shape
        found = np.full((self.depth, n, width), self.piece_at[0], dtype=np.int32)
        node = np.ones((n, width), dtype=np.int32)
        for k in range(min(self.depth, width)):
            node[:, :width - k] = self.following[node[:, :width - k], letters[:, k:]]
            found[k, :, :width - k] = self.piece_at[node[:, :width - k]]
        return found

    def forward(self, found: np.ndarray, letters: np.ndarray, lengths: np.ndarray,
                chance: np.ndarray) -> np.ndarray:
        """Summed probability of each word's first ``t`` letters, per language."""
        n, width = letters.shape
        total = np.zeros((width + 1, n, chance.shape[1]))
        total[0] = 1.0
        for t in range(1, width + 1):
            m = int(np.searchsorted(-lengths, -t, side="right"))
            for k in range(min(self.depth, t)):
                total[t, :m] += total[t - k - 1, :m] * chance[found[k, :m, t - k - 1]]
            total[t, :m] += total[t - 1, :m] * (_UNKNOWN * (letters[:m, t - 1] == 0))[:, None]
        return total


@dataclass
class LanguageModel:
    """Languages and their piece probabilities; a few MB, whatever the corpus."""

    languages: list[str]
    lattice: Lattice
    chance: np.ndarray  # piece, language

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (without its start mark) per language."""
        owner, lengths, letters = self.lattice.parts(words)
        out = np.zeros((len(words), len(self.languages)))
        for k in range(0, len(owner), LINES_AT_ONCE):
            own = lengths[k:k + LINES_AT_ONCE]
            text = letters[k:k + LINES_AT_ONCE, :own[0]]
            total = self.lattice.forward(self.lattice.pieces(text), text, own, self.chance)
            chance = np.log(total[own, np.arange(len(own))])
            if len(owner) == len(words):
                out[owner[k:k + LINES_AT_ONCE]] = chance
            else:
                np.add.at(out, owner[k:k + LINES_AT_ONCE], chance)
        return out


def learn(words: dict[str, dict[str, int]], pieces: list[str], rounds: int = 4) -> LanguageModel:
    """Piece probabilities per language from its word counts, by expectation maximisation."""
    languages = sorted(words)
    lattice = Lattice.of(pieces, {c for own in words.values() for w in own for c in w})
    n_pieces = int(lattice.piece_at.max(initial=0)) + 1
    chance = np.zeros((n_pieces, len(languages)))
    for j, language in enumerate(languages):
        owner, lengths, letters = lattice.parts(list(words[language]))
        letters = letters[:, :lengths.max(initial=0)]
        found = lattice.pieces(letters)
        counts = np.array(list(words[language].values()), dtype=float)[owner]
        own = np.full((n_pieces, 1), 1.0)
        for _ in range(rounds + 1):
            own[-1] = 0.0
            own /= own.sum()
            ahead = lattice.forward(found, letters, lengths, own)[..., 0]
            # The pass from the right: probability of what follows each position.
            behind = np.zeros_like(ahead)
            behind[lengths, np.arange(len(counts))] = 1.0
            weight = counts / ahead[lengths, np.arange(len(counts))]
            expected = np.full(n_pieces, 1e-2)
            for t in range(letters.shape[1] - 1, -1, -1):
                m = int(np.searchsorted(-lengths, -(t + 1), side="right"))
                for k in range(min(lattice.depth, letters.shape[1] - t)):
                    piece = found[k, :m, t]
                    share = own[piece, 0] * behind[t + k + 1, :m]
                    behind[t, :m] += share
                    np.add.at(expected, piece, share * ahead[t, :m] * weight[:m])
            own = expected[:, None]
        own[-1] = 0.0
        chance[:, j] = own[:, 0] / own.sum()
    return LanguageModel(languages, lattice, chance)


def train(labelled: DataFrame, pieces: list[str], text: str = "text", lang: str = "lang",
          key: str = "doc_id", texts_per_language: int = 1_500,
          words_per_language: int = 20_000) -> LanguageModel:
    """Learns a model from about ``texts_per_language`` texts of each language.

    The texts are chosen by a hash of ``key`` at a rate that each language's row count sets,
    and each language gives its most frequent words. Rows with a null text, language or key
    aren't used. Without any word the model has no languages.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"),
                           F.col(text).alias("text")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return learn({}, pieces)
    rate = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = (rows.where(draw < rate[F.col("lang")])
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
              .where(F.length("word") < WORD_LETTERS)
              .groupBy("lang", "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    words: dict[str, dict[str, int]] = {}
    for r in counts.withColumn("place", place).where(F.col("place") <= words_per_language).collect():
        words.setdefault(r.lang, {})[r.word] = r.n
    return learn(words, pieces)


class _Scorer:
    """Scores of whole texts; remembers those of words between calls."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._known = np.zeros((0, len(self._model.languages) + 1))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the summed log probability per language, then the number of words."""
        split = [(t or "").split() for t in texts]
        chunks = [c for own in split for c in own]
        if len(self._slots) > REMEMBERED_WORDS:
            self._forget()
        if new := list(set(chunks).difference(self._slots)):
            # Line ends part the chunks, and count as words without letters.
            words = _WORDS.findall("\n".join(new).lower() + "\n")
            ends = np.fromiter(map("\n".__eq__, words), dtype=bool, count=len(words))
            chance = np.column_stack([self._model.log_chances(words), np.ones(len(words))])
            chance[ends] = 0
            own = np.diff(np.cumsum(chance, axis=0)[ends], axis=0, prepend=0)
            self._slots.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._known = np.concatenate([self._known, own])
        slots = np.fromiter(map(self._slots.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        sums = np.concatenate([np.zeros((1, self._known.shape[1])), np.cumsum(self._known[slots], axis=0)])
        return np.diff(sums[np.r_[0, np.cumsum([len(own) for own in split])].astype(np.int64)], axis=0)


_scorers: dict[str, _Scorer] = {}


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, that language's probability among those known.

    The whole text counts. A null text, one without any letter, and any text under a model
    without languages get ``und`` and score 0. Columns already so named are replaced.
    """
    shared, name = df.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        if name not in _scorers:
            _scorers.clear()
            _scorers[name] = _Scorer(shared.value)
        scorer = _scorers[name]
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        langs, scores, rows, size = [], [], [], 0
        for i, value in enumerate(texts, 1):
            rows.append(value.as_py())
            size += len(rows[-1] or "")
            if size >= TEXT_CHUNK or i == len(texts):
                result = scorer.score(rows)
                chance, some = result[:, :-1], result[:, -1] > 0.5
                if chance.shape[1]:
                    best = chance.argmax(axis=1)
                    top = chance.max(axis=1, keepdims=True)
                    share = 1 / np.exp(chance - top).sum(axis=1)
                else:
                    best, share, some = np.zeros(len(rows), int), np.zeros(len(rows)), some & False
                langs.append(names[np.where(some, best, len(names) - 1)])
                scores.append(np.where(some, share, 0.0))
                rows, size = [], 0
        if not langs:
            return pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    found = predict(F.col(text))
    return df.withColumns({"lang_pred": found["lang"], "score": found["score"]})
