"""Known licences in texts, found by a digest of their canonical form.

Case, punctuation, line breaks, copyright lines and spellings that mean the same are levelled
out. What is left is hashed and looked up among the digests of known licences, for a text as
a whole, with or without a title, and for each of its lines.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Full texts: files named by SPDX identifier, and after "_" what sets a variant apart.
TEXTS = Path(__file__).parent / "license_texts"
# Where the terms end; what follows tells how to apply them, and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Short texts and the notices by which works refer to a licence, by SPDX identifier.
KNOWN_LICENSES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License, Version 2.0",
        "This work is licensed under the Apache License, Version 2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "This work is licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License, version 3",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
}

# Spellings that mean the same, as pattern and common form, applied in this order.
SPELLINGS = (
    (r"\blicence", "license"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bcc by (noncommercial|non commercial)\b", "cc by nc"),
    (r"\b(version|ver|v) ?(?=[0-9])", "version "),
    (r"\b([0-9]+)( 0)+\b", "$1"),
    (r"\bgnu gpl\b", "gnu general public license"),
    (r"\bcopyright (owner|holder)s?\b", "copyright holders"),
    (r"(?m)^ ?all rights reserved ?$", ""),
    (r"(?m)^ ?[0-9a-c] (?=redistributions |neither the name )", ""),
    (r"\bneither the name of [^\n]{1,80}\s(?:[^\n]{0,80}\s)?nor the names of its\s+contributors\b",
     "neither the name of the copyright holders nor the names of its contributors"),
)
# A first line that only names the licence, in canonical form.
TITLE = r"^\s*(?![^\n]*\b(under|licensed|released)\b)([\p{L}\p{N}]+ ){1,8}license( [\p{L}\p{N}]+){0,5} ?\n"


def canonical(text: Column) -> Column:
    """The text with everything levelled out that doesn't tell licences apart.

    Lines stay apart. Lines that only state a copyright become empty.
    """
    out = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*(copyright\b|\(c\)|©)[^\n]*[0-9]{4}[^\n]*$", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, common in SPELLINGS:
        out = F.regexp_replace(out, pattern, common)
    return out


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def _without_title(canonical_text: Column) -> Column:
    return F.regexp_replace(canonical_text, TITLE, "")


def full_texts() -> list[tuple[str, str]]:
    """Identifier and text of each licence in :data:`TEXTS`, also without what follows its terms."""
    out = []
    for file in sorted(TEXTS.glob("*.txt")):
        name, text = file.stem.split("_")[0], file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        out += [(name, text), (name, terms), (name, terms + end)]
    return out


def known_digests(spark: SparkSession, licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """``license`` and ``digest`` of each known text; the first licence wins a shared text."""
    rows = [(name, text) for name, texts in (licenses or KNOWN_LICENSES).items() for text in texts]
    if licenses is None:
        rows += full_texts()
    return spark.createDataFrame(rows, "license string, text string") \
        .select("license", _digest(_without_title(canonical(F.col("text")))).alias("digest")) \
        .groupBy("digest").agg(F.min("license").alias("license"))


def licenses(df: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per text and place where a known licence stands as a whole.

    Columns: ``key``, ``license``, ``line`` (from 1, or 0 if the whole text is the licence) and
    ``digest``. ``known`` is broadcast and must be a list of known texts, not a corpus. Null and
    empty texts match nothing; rows with equal keys each give their own rows.
    """
    units = df.select(F.col(key).alias("key"), canonical(F.col(text)).alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct((i + 1).alias("line"), line.alias("unit")))
    whole = F.when(F.instr("text", "\n") > 0, F.array(F.struct(F.lit(0).alias("line"), _without_title(F.col("text")).alias("unit"))))
    return (units.select("key", F.explode(F.concat(lines, F.coalesce(whole, F.array().cast(
                "array<struct<line:int,unit:string>>")))).alias("u"))
            .where(F.trim("u.unit") != "")
            .select("key", "u.line", _digest(F.col("u.unit")).alias("digest"))
            .join(F.broadcast(known), "digest")
            .select(F.col("key").alias(key), "license", "line", "digest"))
