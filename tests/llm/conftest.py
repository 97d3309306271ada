"""Small tables with odd rows for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR must name the folder of public tokenizer files")
    return folder


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, very long and corrupted texts."""
    rng = random.Random(4)
    return [None, "", "  \n\t ", "one", "Σας ΟΔΟΣ é ½ 日本語", "a\x00b \x1c c", "...!!!", "same text here",
            "same text here", "word " * 3000, "z" * 5000,
            "".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x4E00, 0x9000)])) for _ in range(400))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Null and repeated keys, and columns named like those that operators add."""
    rows = [(None if i == 3 else min(i, 10), t, "x", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, size int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
