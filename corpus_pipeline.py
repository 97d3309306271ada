"""From raw documents to token ids: the stages that a text corpus goes through for training.

Each stage takes the documents that the one before it kept, and a written table lies between
them, so that a lost machine never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import bpe, decontamination, language_id, near_duplicates, secret_scan
from prepkit.llm.jobs import tokenizer_file
from prepkit.llm.tables import read, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in a known language: empty, without letters, or undecided."""
    pieces = language_id.public_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train(docs, pieces)
    # The prediction comes on a copy of the text, so that no column of the documents is lost.
    found = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    """
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    key = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = near_duplicates.near_duplicates(rows.select(key.alias("key"), "doc.text"), key="key")
    return rows.join(groups.where("kept").select("key.row"), "row", "left_semi").select("doc.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that copy a benchmark item."""
    found = decontamination.with_overlaps(docs.select(F.struct("*").alias("doc"), "text"),
                                          read(spark, sf_dir, "benchmark"))
    return found.where(F.size("overlaps") == 0).select("doc.*")


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; every document stays."""
    return secret_scan.redact(docs, secret_scan.forest_for(docs))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's token ids."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("secret scans", secrets_masked),
    ("BPE encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
