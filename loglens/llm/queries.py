"""Training-data jobs over a folder of Parquet tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, decontaminate, embedding_dup, html_text, language_id, lm_score, merkle, near_dup, packing, quality, url_filter
from loglens.llm.common import in_fold
from loglens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and digests of its token ids and of the bytes they decode to.

    ``vocabulary`` is a rank file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(spark, vocabulary or f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; labelled documents of one fold in five are held out from training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, tables_dir, "labels"))
    return quality.score(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", quality.is_good().cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; documents of one fold in four are held out from training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that a corpus keeps."""
    return near_dup.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and a digest of the items found."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


#: The longest rule that fits a page's URL decides; links between hosts decide about the others.
URL_RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to use each web page, by rules on its URL, else by the trust in its host."""
    pages = _table(spark, tables_dir, "pages")
    links = url_filter.page_links(pages).union(url_filter.domain_links(pages))
    return url_filter.judge_urls(pages, URL_RULES, links)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like the documents labelled as good; one fold in five is held out from the target."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    good = _table(spark, tables_dir, "labels").where((F.col("quality") == 1) & ~in_fold("doc_id", 5, 0))
    # Labels grow with the documents: the same join at every size, never a broadcast.
    marked = docs.join(good.select("doc_id", F.lit(True).alias("good")).distinct().hint("merge"), "doc_id", "left")
    return lm_score.score(marked, "good")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof of membership for every document, tried on a copy of the table in which one document in five was lower-cased."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Both digests come from one pass over the texts; afterwards only digests move.
    leaves = docs.select("doc_id", "source", merkle.row_digest(*columns).alias("leaf"), F.when(in_fold("doc_id", 5, 0), lower).alias("changed"), "lang", "n_chars")
    leaves = leaves.select("doc_id", "source", "leaf", F.when(F.col("changed").isNotNull(), merkle.row_digest(*columns[:4], "changed")).alias("changed"))
    proved = merkle.manifest(leaves, "source", "doc_id", "leaf")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents cut and packed into training sequences of at most 4,096 tokens; token id 2 ends a document.

    ``vocabulary`` is a tokenizer's JSON file; by default ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names.
    """
    words = packing.read_vocabulary(spark, vocabulary or f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    pieces = packing.pack_texts(_table(spark, tables_dir, "documents"), words, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
