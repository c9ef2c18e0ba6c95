"""Every table job against its oracle SQL on the scale-0.01 tables."""

import pytest

from loglens.plans import access_log, access_log_sql, documents, texts, texts_sql
from tests.oracle import assert_same, connect

LOG_JOBS = [
    "access_log_records", "ip_count", "ip_count_last_address", "image_request_count",
    "status_code_counts", "client_summary", "top_clients", "monthly_request_count",
    "hourly_request_count", "month_hour_ip_count", "year_month_ip_count", "monthly_ip_count",
    "hourly_ip_count", "monthly_image_request_count", "monthly_status_count", "daily_request_count",
    "distinct_clients_per_month", "subnet_request_count", "request_method_count",
    "uri_request_count", "top_uris", "bytes_served_per_month", "utc_hourly_request_count",
    "utc_hour_request_count", "client_first_last_seen", "client_visit_count", "hourly_visit_starts",
    "status_class_per_utc_hour", "referrer_host_count", "user_agent_product_count",
    "client_bytes_served", "error_client_count", "hot_client_share_per_month",
    "monthly_document_counts", "malformed_log_lines", "log_file_quality_summary",
    "ip_key_disagreement", "redelivered_log_rows", "client_subnet_heavy_hitters",
    "not_found_targets", "daily_top_client_share",
    "visit_path_steps", "merged_daily_log", "typed_access_log", "client_cohort_retention", "client_peak_rate",
]

TEXT_JOBS = ["word_tokens", "top_words", "word_count_per_play", "word_document_frequency",
             "text_line_count", "play_search_index", "play_speeches", "word_collocations", "catalog_load_audit"]


@pytest.fixture(scope="module")
def con(tables):
    return connect(tables)


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_job(spark, tables, con, name):
    assert_same(getattr(access_log, name)(spark, tables), con, getattr(access_log_sql, name.upper()))


@pytest.mark.parametrize("name", TEXT_JOBS)
def test_text_job(spark, tables, con, name):
    assert_same(getattr(texts, name)(spark, tables), con, getattr(texts_sql, name.upper()))


def test_status_count_job(spark, tables, con):
    assert_same(access_log.status_count(spark, tables, "200"), con, access_log_sql.SUCCESS_COUNT)


def test_catalog_jobs(spark, tables, con):
    spark.read.parquet(f"{tables}/comedies.parquet").createOrReplaceTempView("comedies")
    assert_same(texts.table_line_count(spark, "comedies"), con, texts_sql.TABLE_LINE_COUNT)
    assert_same(texts.catalog_word_count(spark, "comedies"), con, texts_sql.CATALOG_WORD_COUNT)


def test_document_loads(spark, tables, con):
    assert_same(documents.load_access_log_documents(spark, tables), con,
                access_log_sql.LOAD_ACCESS_LOG_DOCUMENTS)
    assert_same(documents.load_monthly_log_documents(spark, tables), con,
                access_log_sql.LOAD_MONTHLY_LOG_DOCUMENTS)
