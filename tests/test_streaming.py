"""Streaming jobs: files arrive one by one, copies arrive late, the query is
stopped and restarted on its checkpoint, and the final state must equal the
batch result over everything."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from loglens.operators import logs, text
from loglens.sinks import documents
from loglens.sinks.documents import (keyed_documents, merge_log_documents, read_collection,
                                     )
from loglens.streaming import jobs
from tests.fixtures import log_frame
from tests.oracle import rows

K = ("log_file", "line_no")


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/access_log.parquet")


def _deliver(raw, folder, part):
    """Write the rows of delivery ``part`` (0, 1, 2) as one Parquet file.

    Deliveries 0 and 1 split the lines by position; delivery 2 re-sends every
    tenth line of both, long after the first copy.
    """
    if part < 2:
        rows_ = raw.where(F.pmod(F.col("line_no"), F.lit(2)) == part)
    else:
        rows_ = raw.where(F.pmod(F.col("line_no"), F.lit(10)) == 3)
    rows_.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/delivery={part}")


def _folders(sink):
    return sorted(f for f in os.listdir(sink) if not f.startswith("."))


def test_keyed_load_reads_all_keys_when_a_batch_names_many_files(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "NAMED_FILES", 1)
    docs, target = keyed_documents(raw), str(tmp_path / "docs")
    for _ in range(2):
        merge_log_documents(docs, target)
    assert read_collection(spark, target, "ACCESS_LOG").count() == docs.count()


@pytest.mark.parametrize("job, batch", [
    ("idempotent_access_log_load", keyed_documents),
    ("streaming_hourly_ip_count", logs.hourly_ip_count),
    ("streaming_image_request_count", logs.image_request_count),
    ("streaming_ip_count", logs.ip_count),
    ("streaming_log_document_load", keyed_documents),
    ("streaming_monthly_ip_count", logs.monthly_ip_count),
    ("streaming_status_code_counts", logs.status_code_counts),
    ("streaming_utc_hour_request_count", logs.utc_hour_request_count),
    ("streaming_word_count", text.word_count),
])
def test_jobs_stream_a_table_stored_as_a_folder(spark, tmp_path, job, batch):
    log_frame(spark, copies=[0, 5]).repartition(3).write.parquet(f"{tmp_path}/access_log.parquet")
    log_frame(spark).repartition(3).write.parquet(f"{tmp_path}/play_lines.parquet")
    want = batch(log_frame(spark))
    assert rows(getattr(jobs, job)(spark, str(tmp_path)).select(want.columns).collect()) == rows(want.collect())
