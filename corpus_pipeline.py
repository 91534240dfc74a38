"""A training corpus from raw documents: five stages, each stored before the next one reads it.

Toxic documents go first, then texts in no learned language, then all but one document of every group
of near duplicates, then documents that contain benchmark items. What is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import bpe, decontamination, jaccard_join, language, toxicity
from millrace.session import configure, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    model = toxicity.train(docs, configure(spark).read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_documents(docs, model).where("predicted = 0").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; all if none has a label."""
    dictionaries = language.build_dictionaries(language.sample_texts(docs))
    if not dictionaries:
        return docs
    return language.predict_languages(docs, dictionaries).where("accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.remove_leaks(docs, configure(spark).read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, with their count and digests."""
    return bpe.encode_documents(docs, bpe.default_tokenizer("byte_bpe_50k.json"), keep=["lang", "source"], with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    target = scratch_folder(configure(spark), "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/stage={number}")
        docs = spark.read.parquet(f"{target}/stage={number}")
    return docs
