"""Results do not depend on partitioning, copies or the session time zone."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import logs, text
from loglens.sources.tables import access_log, play_lines
from tests.oracle import rows

K = ("log_file", "line_no")
OPS = ["ip_count", "monthly_ip_count", "hourly_ip_count", "status_code_counts", "image_request_count",
       "utc_hour_request_count", "daily_request_count", "client_first_last_seen"]


@pytest.fixture(scope="module")
def log(spark, data_root):
    return access_log(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("op", OPS)
def test_partitioning_and_extra_copies_change_nothing(spark, log, op):
    fn = getattr(logs, op)
    base = rows(fn(log, line_key=K).collect())
    shuffled = log.repartition(7, "line").unionByName(log.where(F.col("line_no") % 3 == 0))
    assert rows(fn(shuffled, line_key=K).collect()) == base


@pytest.mark.parametrize("op", ["utc_hour_request_count", "utc_hourly_request_count", "client_first_last_seen",
                                "daily_request_count", "monthly_ip_count"])
def test_session_time_zone_changes_nothing(spark, log, op):
    fn = getattr(logs, op)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = [tuple(r) for r in fn(log, line_key=K).collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        other = [tuple(r) for r in fn(log, line_key=K).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Instants are the same; only their display may differ, so compare epochs.
    def epochs(rs):
        return sorted(tuple(x.timestamp() if hasattr(x, "timestamp") and hasattr(x, "tzinfo") else x for x in r)
                      for r in rs)
    assert epochs(base) == epochs(other)


def test_word_counts_sum_to_tokens(spark, data_root):
    plays = play_lines(spark, f"{data_root}/sf0.001")
    total = text.word_count(plays).agg(F.sum("cnt")).first()[0]
    assert total == text.explode_words(plays).count()


def test_last_address_counts_every_line(spark, log):
    counted = logs.ip_count_last_address(log, line_key=K).agg(F.sum("cnt")).first()[0]
    assert counted == log.select(*K).distinct().count()


def test_clean_lines_agree_per_client(spark, log):
    from loglens.functions import columns as C

    keys = log.select("*", C.first_four_words("line").alias("w"), C.last_dotted_quad("line").alias("q"),
                      C.client_field("line").alias("f"), C.month_of("line").alias("m"),
                      C.hour_of("line").alias("h"))
    clean = keys.where("w = q AND q = f AND m IS NOT NULL AND h IS NOT NULL").select(*log.columns)
    by_words = dict(logs.ip_count(clean, line_key=K).collect())
    by_month = {}
    for r in logs.monthly_ip_count(clean, line_key=K).collect():
        by_month[r.ip] = by_month.get(r.ip, 0) + r.cnt
    by_hour = {}
    for r in logs.hourly_ip_count(clean, line_key=K).collect():
        by_hour[r.ip] = by_hour.get(r.ip, 0) + r.cnt
    assert by_words and by_words == by_month == by_hour
