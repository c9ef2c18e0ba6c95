"""Batch jobs from a folder of text files to a folder of results.

Each job reads every line under ``src`` (any of LF, CRLF or CR endings), runs
one operator and writes ``key<TAB>count`` text under ``dst``, which must not
exist yet. Counting jobs write in ascending key byte order; the month and hour
jobs write one ``month=N`` / ``hour=N`` folder per bucket that has rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from loglens.operators import logs, text
from loglens.sinks.text import write_bucketed_counts, write_kv_text
from loglens.sources import sequence
from loglens.sources.text import read_lines


def word_count_job(spark: SparkSession, src: str, dst: str) -> None:
    """Case-sensitive word frequency of a text folder."""
    write_kv_text(text.word_count(read_lines(spark, src)), dst, "word")


def long_word_count_job(spark: SparkSession, src: str, dst: str) -> None:
    """Frequency of lower-cased words longer than three characters."""
    write_kv_text(text.long_word_count(read_lines(spark, src)), dst, "word")


def ip_count_job(spark: SparkSession, src: str, dst: str) -> None:
    """Requests per first-four-words client key of a log folder."""
    write_kv_text(logs.ip_count(read_lines(spark, src)), dst, "ip")


def status_count_job(spark: SparkSession, src: str, dst: str, code: str = "200",
                     on_malformed: str = "drop") -> None:
    """Lines of a log folder whose status word is ``code``; the code is checked first."""
    if not code:
        raise ValueError("status code must be a non-empty string")
    write_kv_text(logs.status_count(read_lines(spark, src), code, on_malformed=on_malformed), dst, "status")


def success_count_job(spark: SparkSession, src: str, dst: str, on_malformed: str = "drop") -> None:
    """:func:`status_count_job` for ``200``."""
    status_count_job(spark, src, dst, "200", on_malformed)


def monthly_ip_count_job(spark: SparkSession, src: str, dst: str, on_malformed: str = "drop") -> None:
    """Requests per logged month and client field, one folder per month."""
    counts = logs.monthly_ip_count(read_lines(spark, src), on_malformed=on_malformed)
    write_bucketed_counts(counts, dst, "month")


def hourly_ip_count_job(spark: SparkSession, src: str, dst: str, on_malformed: str = "drop") -> None:
    """Requests per logged hour and client field, one folder per hour."""
    counts = logs.hourly_ip_count(read_lines(spark, src), on_malformed=on_malformed)
    write_bucketed_counts(counts, dst, "hour")


def image_request_count_job(spark: SparkSession, src: str) -> Row:
    """The three image-class counts of a log folder, returned as the job's result."""
    return logs.image_request_count(read_lines(spark, src)).first()


def text_to_sequence_file_job(spark: SparkSession, src: str, dst: str) -> None:
    """Text folder to uncompressed SequenceFiles of ``(byte offset, line)``."""
    sequence.text_to_sequence_file(spark, src, dst)


def text_to_snappy_sequence_file_job(spark: SparkSession, src: str, dst: str) -> None:
    """Text folder to Snappy block-compressed SequenceFiles."""
    sequence.text_to_snappy_sequence_file(spark, src, dst)


def sequence_file_to_text_job(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """SequenceFiles of any codec to ``offset<TAB>line`` text; returns the text read back."""
    return sequence.sequence_file_to_text(spark, src, dst)
