"""Secrets, licences, shards, quality rules and URL rules. All credentials are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from prepkit.llm import license_scan, quality_rules, secret_scan, sharding, url_filter


def test_masking_covers_secrets_that_begin_alike_and_keeps_other_columns(spark):
    # Made up for the test: the longer credential begins with the shorter one.
    short = "k9Qz81LmP0xT47sWv2Ra"
    rows = [(f'token = "{short}" and token = "{short}KD81"', "mine", "a.py"), ("no secret", None, None), (None, "x", "b")]
    docs = spark.createDataFrame(rows, "text string, findings string, source string")
    every = secret_scan.Forest([], ["1.0D"])
    got = [tuple(r) for r in secret_scan.redact(docs, every).collect()]
    assert got == [('token = "<secret>" and token = "<secret>"', "mine", "a.py"), *rows[1:]]


def test_short_and_unusual_credentials_are_masked_where_they_stand(spark):
    # Made up for the test: none of these is a real credential.
    rng = random.Random(8)
    def value(letters: str, size: int) -> str:
        return "".join(rng.choice(letters) for _ in range(size))

    texts = [f'login with password = "{value("abcXYZ", 5)}{rng.randrange(10, 99)}&{value("de", 2)}" today' for _ in range(60)]
    texts += [f"api_key: {value('qwertzuiopasdfghjkl', 26)} is set" for _ in range(60)]
    clean = [f"the secret: {value('abcdefgh', 7)} and number {rng.randrange(10 ** 16, 10 ** 17)} stay" for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "a/b.py") for i, t in enumerate(texts + clean)], "doc_id int, text string, source string")
    forest = secret_scan.forest_for(docs)
    got = [r.text for r in secret_scan.redact(docs, forest).orderBy("doc_id").collect()]
    assert got[:60] == ['login with password = "<secret>" today'] * 60
    assert got[60:120] == ["api_key: <secret> is set"] * 60
    assert got[120:] == clean
    for r in secret_scan.scan(docs, forest).collect():
        assert all(r.text[f.place - 1:].startswith(f.value) for f in r.findings)


def test_secrets_are_told_from_numbers_and_masked(spark, odd_docs, no_docs):
    rng = random.Random(3)
    def secret() -> str:
        return "".join(rng.choice("0123456789abcdef") for _ in range(40))

    rows = [(i, f'some plain words here token = "{secret()}" and more', "a/b.py") for i in range(60)]
    rows += [(100 + i, f"card {rng.randrange(10 ** 15, 10 ** 16)} was charged today", "a/b.txt") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    forest = secret_scan.forest_for(docs)
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, forest).collect()}
    for i, text, _ in rows:
        assert clean[i] == (re.sub("[0-9a-f]{40}", "<secret>", text) if i < 100 else text)
    odd = secret_scan.redact(odd_docs, forest, path=None)
    assert odd.columns == odd_docs.columns and odd.exceptAll(odd_docs).count() == 0
    nothing = secret_scan.forest_for(no_docs)
    assert secret_scan.redact(docs, nothing).exceptAll(docs).count() == 0


def test_license_texts_match_in_any_layout(spark, odd_docs, no_docs):
    known = license_scan.known_digests(spark)
    mit = license_scan.KNOWN_LICENSES["MIT"][-1]
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ,")), (2, "Text.\nReleased under the MIT licence!"),
        (3, "licensed under the apache license v2"), (4, "He was released under the bridge.")], "doc_id int, text string")
    got = {(r.doc_id, r.license, r.line) for r in license_scan.licenses(docs, known).collect()}
    assert got == {(1, "MIT", 0), (2, "MIT", 2), (3, "Apache-2.0", 1)}
    assert license_scan.licenses(odd_docs, known).count() == license_scan.licenses(no_docs, known).count() == 0


def test_whole_license_files_match_with_and_without_title(spark):
    known = license_scan.known_digests(spark)
    texts = dict(license_scan.full_texts()[::-1])
    rows = license_scan.full_texts()
    rows.append(("MIT", "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + license_scan.KNOWN_LICENSES["MIT"][-1]))
    rows.append(("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n"
                 + texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Body nor").replace("3. ", "* ")))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    got = {(r.doc_id, r.license) for r in license_scan.licenses(docs, known).where("line = 0").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}


def test_shards_are_exact_and_repeatable(spark, odd_docs, no_docs):
    docs = spark.range(1003).repartition(7, "id")
    shards = sharding.shuffle_to_shards(docs, 16, stretch_rows=20)
    rows = sorted(map(tuple, shards.collect()))
    assert [r[0] for r in rows] == list(range(1003))
    sizes = Counter(r[1] for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(r[1:] for r in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]
    assert sorted(map(tuple, sharding.shuffle_to_shards(docs, 16, stretch_rows=20).collect())) == rows
    assert sharding.shuffle_to_shards(odd_docs, 16).drop("shard", "slot").exceptAll(odd_docs).count() == 0
    assert sharding.shuffle_to_shards(no_docs, 4).count() == 0


def test_matrix_lines_add_up_and_large_draws_follow_the_law():
    rows, stretches = np.array([5, 0, 40, 13, 2]), np.array([20, 20, 20])
    lines = np.array([sharding.matrix_line(rows, stretches, i, seed=1) for i in range(5)])
    assert (lines.sum(axis=1) == rows).all() and (lines.sum(axis=0) == stretches).all() and (lines >= 0).all()
    rng = np.random.default_rng(0)
    draws = [sharding.hypergeometric(rng, 3 * 10 ** 9, 10 ** 9, 10 ** 6) for _ in range(200)]
    assert abs(np.mean(draws) - 750_000) < 150 and 300 < np.std(draws) < 600


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark, odd_texts, no_docs):
    rng = random.Random(8)
    texts = [*odd_texts, *("".join(rng.choice(["a ", "b ", "c# ", "\n", "é<"]) for _ in range(rng.randrange(80)))
                           for _ in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in quality_rules.with_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
    assert quality_rules.with_counts(no_docs).count() == 0


def test_rules_single_out_poor_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [f"word{rng.randrange(900)}" for _ in range(50)]
        poor = i % 5 == 0
        rows.append((i, " ".join(w + "###" * (poor and i % 2) for w in words).upper() if poor else " ".join(words), int(not poor)))
    docs = quality_rules.with_counts(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    rules = quality_rules.train(docs.where("doc_id < 400"))
    assert rules
    wrong = docs.where("doc_id >= 400").where(quality_rules.verdict(rules) != (F.col("quality") == 1))
    assert wrong.count() == 0
    assert quality_rules.train(docs.where("quality = 1")) == []
    assert docs.where(quality_rules.verdict([])).count() == docs.count()


def test_urls_by_rule_and_by_list(spark):
    rows = [("http://a.example.com/en/x", "example.com/en/", "block"), ("http://WWW.example.com/en/x", "www.example.com/en/", "allow"),
            ("https://example.com/fr/", "com/", "allow"), ("http://x.net/es/1", "net/es/", "block"),
            ("http://notexample.org/p?q=1", None, "block"), ("http://www.notexample.org/p.html#x", None, "block"),
            ("http://notexample.org/other", None, "allow"), ("no url", None, "allow"), (None, None, "allow"), ("", None, "allow")]
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(rows)], "page_id int, url string")
    listed = spark.createDataFrame([("https://notexample.org/p/",), ("https://notexample.org/p",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, listed).collect()}
    assert got == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(rows)}
    assert url_filter.judge(pages, listed.where("false")).where("rule is null and verdict = 'block'").count() == 0
