"""Command-line jobs: ``python -m loglens JOB ARGS`` or ``spark-submit loglens/cli.py JOB ARGS``.

Each job reads a folder (or a catalog table), runs on the session's cluster
and writes its result, one job per command:

    word-count IN OUT                 word<TAB>count, ascending by word bytes
    long-word-count IN OUT            lower-cased words longer than 3 characters
    ip-count IN OUT                   first four words of each line joined by dots
    success-count IN OUT              lines whose status word is 200
    status-count IN OUT CODE          lines whose status word is CODE
    image-count IN                    prints {"jpg": .., "gif": .., "other": ..}
    monthly-ip-count IN OUT           month=N folders of ip<TAB>count
    hourly-ip-count IN OUT            hour=N folders of ip<TAB>count
    text-to-sequence IN OUT           SequenceFiles of (byte offset, line)
    text-to-snappy-sequence IN OUT    the same, Snappy block-compressed
    sequence-to-text IN OUT           offset<TAB>line text from SequenceFiles
    load-documents IN TARGET          ACCESS_LOG collection under TARGET
    load-monthly-documents IN TARGET  LOG_01 .. LOG_12 collections under TARGET
    line-count TABLE                  prints {"cnt": ..} for a catalog table column
    stream KIND SOURCE SINK CHECKPOINT
                                      a streaming job over the Parquet files of
                                      SOURCE: running counts (ip-count,
                                      status-codes, monthly-ip, hourly-ip,
                                      images, utc-hours, words), the keyed
                                      document load (documents) or the
                                      malformed-line quarantine (quarantine);
                                      --once processes what is there and stops

The status, month, hour and document jobs take ``--on-malformed fail`` to stop
on a line they cannot read instead of dropping it.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from loglens.operators import logs, quality, text
from loglens.plans import jobs, texts
from loglens.sinks.documents import load_log_documents, load_log_documents_by_month, upsert_log_documents
from loglens.sources.tables import LOG_LINE_KEY
from loglens.sources.text import read_lines
from loglens.streaming.runner import (read_parquet_stream, start_append, start_running_counts,
                                      state_partitions, use_rocksdb_state_store)

RUNNING_COUNTS = {
    "ip-count": lambda s: logs.ip_count(s, line_key=LOG_LINE_KEY),
    "status-codes": lambda s: logs.status_code_counts(s, line_key=LOG_LINE_KEY),
    "monthly-ip": lambda s: logs.monthly_ip_count(s, line_key=LOG_LINE_KEY),
    "hourly-ip": lambda s: logs.hourly_ip_count(s, line_key=LOG_LINE_KEY),
    "images": lambda s: logs.image_request_count(s, line_key=LOG_LINE_KEY),
    "utc-hours": lambda s: logs.utc_hour_request_count(s, line_key=LOG_LINE_KEY),
    "words": lambda s: text.word_count(s),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loglens", description="Text and access-log jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, *args: str, malformed: bool = False) -> argparse.ArgumentParser:
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(a)
        if malformed:
            sp.add_argument("--on-malformed", choices=("drop", "fail"), default="drop")
        return sp

    for name in ("word-count", "long-word-count", "ip-count", "text-to-sequence",
                 "text-to-snappy-sequence", "sequence-to-text"):
        job(name, "src", "dst")
    for name in ("success-count", "monthly-ip-count", "hourly-ip-count"):
        job(name, "src", "dst", malformed=True)
    job("status-count", "src", "dst", "code", malformed=True)
    job("image-count", "src")
    for name in ("load-documents", "load-monthly-documents"):
        sp = job(name, "src", "target", malformed=True)
        sp.add_argument("--format", default="json")
    sp = job("line-count", "table")
    sp.add_argument("--column", default="line_data")
    sp = sub.add_parser("stream")
    sp.add_argument("kind", choices=(*RUNNING_COUNTS, "documents", "quarantine"))
    for a in ("source", "sink", "checkpoint"):
        sp.add_argument(a)
    sp.add_argument("--once", action="store_true", help="process the files present, then stop")
    sp.add_argument("--interval", default="1 minute")
    sp.add_argument("--max-files-per-trigger", type=int, default=None)
    sp.add_argument("--state-partitions", type=int, default=None,
                    help="state partitions of a new checkpoint (default: spark.sql.shuffle.partitions)")
    return p


def _stream(spark: SparkSession, args) -> None:
    use_rocksdb_state_store(spark)
    source = read_parquet_stream(spark, args.source, max_files_per_trigger=args.max_files_per_trigger)
    with state_partitions(spark, args.state_partitions):
        if args.kind in RUNNING_COUNTS:
            query = start_running_counts(RUNNING_COUNTS[args.kind](source), args.sink, args.checkpoint,
                                         available_now=args.once, interval=args.interval)
        elif args.kind == "documents":
            query = upsert_log_documents(source, args.sink, args.checkpoint, fmt="parquet",
                                         available_now=args.once)
        else:
            query = start_append(quality.malformed_log_lines(source, line_key=LOG_LINE_KEY), args.sink,
                                 args.checkpoint, available_now=args.once, interval=args.interval)
    query.awaitTermination()


def run(argv: list[str], spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"loglens {args.job}").getOrCreate()
    on_malformed = getattr(args, "on_malformed", "drop")
    simple = {
        "word-count": jobs.word_count_job,
        "long-word-count": jobs.long_word_count_job,
        "ip-count": jobs.ip_count_job,
        "text-to-sequence": jobs.text_to_sequence_file_job,
        "text-to-snappy-sequence": jobs.text_to_snappy_sequence_file_job,
        "sequence-to-text": jobs.sequence_file_to_text_job,
    }
    checked = {
        "success-count": jobs.success_count_job,
        "monthly-ip-count": jobs.monthly_ip_count_job,
        "hourly-ip-count": jobs.hourly_ip_count_job,
    }
    if args.job in simple:
        simple[args.job](spark, args.src, args.dst)
    elif args.job in checked:
        checked[args.job](spark, args.src, args.dst, on_malformed=on_malformed)
    elif args.job == "status-count":
        jobs.status_count_job(spark, args.src, args.dst, args.code, on_malformed)
    elif args.job == "image-count":
        print(json.dumps(jobs.image_request_count_job(spark, args.src).asDict()))
    elif args.job == "load-documents":
        load_log_documents(read_lines(spark, args.src), args.target, fmt=args.format,
                           on_malformed=on_malformed)
    elif args.job == "load-monthly-documents":
        load_log_documents_by_month(read_lines(spark, args.src), args.target, fmt=args.format, on_malformed=on_malformed)
    elif args.job == "line-count":
        print(json.dumps(texts.table_line_count(spark, args.table, args.column).first().asDict()))
    elif args.job == "stream":
        _stream(spark, args)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
