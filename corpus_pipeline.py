"""Turns the ``documents`` table into token lists for training, a stage at a time.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps; the last returns their tokens. ``run`` writes every stage's result to the
shared folder before the next one reads it, so a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, decontaminate, language_id, near_dup, quality
from loglens.llm.common import saved
from loglens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those with no clearly likeliest language."""
    judged = language_id.identify(docs, language_id.train(docs))
    return judged.where(language_id.known_language()).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.score(docs, model).where(quality.is_good()).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_dup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(saved(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with benchmark passages in at least one word of twenty."""
    found = decontaminate.contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    dropped = found.where(decontaminate.is_contaminated()).select("doc_id")
    return docs.join(saved(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and digests that show what they decode to."""
    ranks = bpe.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    # Stored first: encoding and decoding in one task would hold two Python workers, each with its vocabulary.
    encoded = saved(bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks), "token-ids")
    decoded = bpe.decode_ids(encoded, ranks)
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
