"""Jobs over stored corpora: each reads its tables from a folder and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (bpe, decontamination, extraction, fingerprints, jaccard_join, language, quality, sharding, token_counts,
                          toxicity, warc)
from millrace.session import configure

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def bpe_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return bpe.encode_documents(_table(spark, folder, "documents"), bpe.default_tokenizer("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    found = sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    held_out = language.key_fold("doc_id", 4) == 2
    scored = toxicity.learn_and_score(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), bpe.default_tokenizer("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = language.key_fold("doc_id", 3) == 1
    found = language.learn_and_predict(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, with its copies and links."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = language.key_fold("doc_id", 3) == 1
    scored = quality.learn_and_score(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
