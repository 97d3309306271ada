"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each job takes ``(spark, tables_dir)``, applies one operator to the whole table and returns its
result with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import (
    bpe,
    decontamination,
    language_id,
    license_scan,
    main_text,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
)
from prepkit.llm.tables import read, written


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    pieces = language_id.public_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train(docs.where(~held_out), pieces)
    return language_id.identify(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in the documents, with the forest's verdict; values are hashed."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = secret_scan.scan(docs, secret_scan.forest_for(docs))
    return found.select("doc_id", F.explode("findings").alias("f")).select(
        "doc_id", F.col("f.place").alias("place"), F.length("f.value").alias("length"),
        F.sha2("f.value", 256).alias("value_sha256"), F.col("f.score").alias("score"),
        (F.col("f.score") >= 0.5).alias("is_secret"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs, length=200)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that documents, or lines of them, consist of."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return license_scan.licenses(docs, license_scan.known_digests(spark))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over 16 shards whose row counts differ by one at most."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_to_shards(docs, shards=16).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, fixed base rules, and the verdict of rules learned from labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = written(quality_rules.with_counts(docs).drop("text"))
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.train(counted.join(labels, "doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which one stays."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that copy a benchmark item, exactly or with edits, and where."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.overlaps(docs, read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages, main_text.fit(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
