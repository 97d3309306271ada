from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prepkit.llm import bpe, language_id


def test_ids_and_decoded_text_equal_the_library(spark, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*odd_texts, "a<|endoftext|>b <|startoftext|><|endoftext|>", "It's I'LL aaaa aaaaaaa don't"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_unknown_and_missing_ids_decode_to_nothing(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    lists = spark.createDataFrame([(0, None), (1, []), (2, [-1, 3306, 10 ** 6])], "k int, ids array<int>")
    got = {r.k: r.decoded for r in bpe.decode(lists, path).collect()}
    assert got == {0: "", 1: "", 2: "hello</w>"}


def _sentences(rng: random.Random, words: list[str]) -> str:
    return " ".join(rng.choice(words) for _ in range(30))


def test_held_out_texts_get_their_language(spark, tokenizers_dir, odd_docs, no_docs):
    rng = random.Random(1)
    words = {"en": "the house with many windows stands near water and they often walk there".split(),
             "de": "das haus mit vielen fenstern steht nahe am wasser und sie gehen oft dorthin".split()}
    rows = [(i, _sentences(rng, words[lang]), lang) for i, lang in enumerate(["en", "de"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language_id.public_pieces(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    model = language_id.train(docs.where("doc_id < 100"), pieces)
    found = language_id.identify(docs.where("doc_id >= 100"), model)
    assert found.where((F.col("lang") != F.col("lang_pred")) | ~F.col("score").between(0.9, 1)).count() == 0

    odd = language_id.identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    for r in odd:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not has_letter)
    nothing = language_id.train(no_docs, pieces)
    assert {r.lang_pred for r in language_id.identify(odd_docs, nothing).collect()} == {"und"}


def test_score_sums_all_segmentations():
    model = language_id.learn({"x": {"ab": 3, "b": 1}}, ["ab", "▁a"], rounds=2)
    lattice, chance = model.lattice, model.chance[:, 0]
    letters = {c: i for i, c in enumerate(sorted({"▁", "a", "b", "ab", "▁a"}))}
    p = {c: chance[i] for c, i in letters.items()}
    want = p["▁"] * p["a"] * p["b"] + p["▁a"] * p["b"] + p["▁"] * p["ab"]
    import numpy as np
    assert np.isclose(np.exp(model.log_chances(["ab"])[0, 0]), want)
    assert lattice.depth == 2
