"""Streaming jobs over the raw tables in ``tables_dir``.

Each job reads its table as a stream, checkpoints its progress and state
under the cluster's shared folder, runs until every present row is
processed, and returns what its sink then holds. New checkpoints get one
state partition per core of the cluster (``defaultParallelism``). Run
against the same checkpoint again, a job resumes where it stopped; rows
that arrive later, including late re-deliveries of a line, are counted
exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import logs, quality, text
from loglens.scratch import new_folder
from loglens.sinks.documents import KEYED_DOCUMENT_SCHEMA, read_collection, upsert_log_documents
from loglens.sources.hadoop import is_folder
from loglens.sources.tables import LOG_LINE_KEY, table_path
from loglens.streaming.runner import (read_parquet_stream, running_counts, start_append,
                                      start_running_counts, state_partitions, use_rocksdb_state_store)

K = LOG_LINE_KEY
#: Input of one micro-batch; a stop loses at most this much work.
BATCH_BYTES = 512 << 30


def _table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The rows of a table as a stream, whether it is one Parquet file or a folder of them."""
    path = table_path(tables_dir, table)
    if is_folder(spark, path):
        return read_parquet_stream(spark, path, max_bytes_per_trigger=BATCH_BYTES)
    # A stream reads folders only, so a single file is picked by name from the folder around it.
    return read_parquet_stream(spark, tables_dir, f"{table}.parquet", max_bytes_per_trigger=BATCH_BYTES)


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run_counts(spark: SparkSession, stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
               label: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run ``aggregate`` over ``stream`` to completion; return all counts."""
    use_rocksdb_state_store(spark)
    sink = sink or new_folder(spark, f"{label}-sink")
    checkpoint = checkpoint or new_folder(spark, f"{label}-checkpoint")
    with state_partitions(spark, _cores(spark)):
        query = start_running_counts(aggregate(stream), sink, checkpoint)
    query.awaitTermination()
    return running_counts(spark, sink)


def streaming_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per first-four-words client key."""
    return run_counts(spark, _table_stream(spark, tables_dir, "access_log"),
                      lambda s: logs.ip_count(s, line_key=K), "ip-count")


def streaming_status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per status word."""
    return run_counts(spark, _table_stream(spark, tables_dir, "access_log"),
                      lambda s: logs.status_code_counts(s, line_key=K), "status-codes")


def streaming_monthly_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per logged month and client field."""
    return run_counts(spark, _table_stream(spark, tables_dir, "access_log"),
                      lambda s: logs.monthly_ip_count(s, line_key=K), "monthly-ip")


def streaming_hourly_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per logged hour and client field."""
    return run_counts(spark, _table_stream(spark, tables_dir, "access_log"),
                      lambda s: logs.hourly_ip_count(s, line_key=K), "hourly-ip")


def streaming_image_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running jpg, gif and other request counts (one row)."""
    return run_counts(spark, _table_stream(spark, tables_dir, "access_log"),
                      lambda s: logs.image_request_count(s, line_key=K), "images")


def streaming_utc_hour_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per UTC calendar hour; late lines count in their own hour."""
    return run_counts(spark, _table_stream(spark, tables_dir, "access_log"),
                      lambda s: logs.utc_hour_request_count(s, line_key=K), "utc-hours")


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running case-sensitive word counts over arriving play lines."""
    return run_counts(spark, _table_stream(spark, tables_dir, "play_lines"),
                      lambda s: text.word_count(s), "words")


def streaming_log_document_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load keyed log documents as rows arrive, once per line; returns the collection."""
    target = new_folder(spark, "documents")
    stream = _table_stream(spark, tables_dir, "access_log")
    upsert_log_documents(stream, target, new_folder(spark, "documents-checkpoint"), fmt="parquet").awaitTermination()
    return read_collection(spark, target, "ACCESS_LOG", KEYED_DOCUMENT_SCHEMA, "parquet")


def idempotent_access_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every access-log line by key, then once more as a rerun that has lost its checkpoint; it adds nothing."""
    target = new_folder(spark, "documents")
    for _ in range(2):
        stream = _table_stream(spark, tables_dir, "access_log")
        upsert_log_documents(stream, target, new_folder(spark, "documents-checkpoint"), fmt="parquet").awaitTermination()
    return read_collection(spark, target, "ACCESS_LOG", KEYED_DOCUMENT_SCHEMA, "parquet")


def streaming_malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append flagged lines to a quarantine table as they arrive, once per line."""
    use_rocksdb_state_store(spark)
    sink = new_folder(spark, "quarantine")
    checkpoint = new_folder(spark, "quarantine-checkpoint")
    stream = _table_stream(spark, tables_dir, "access_log")
    with state_partitions(spark, _cores(spark)):
        query = start_append(quality.malformed_log_lines(stream, line_key=K), sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink)
