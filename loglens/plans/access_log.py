"""Jobs over a raw access-log table (``access_log.parquet`` in ``tables_dir``).

The table holds ``log_file, line_no, line``. A line can be delivered more
than once, so each job counts one row per distinct ``(log_file, line_no)``;
the operators drop copies after projecting the few columns they need.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import approx, clients, logs, quality
from loglens.scratch import new_folder
from loglens.sinks.daily_log import write_daily_log
from loglens.sinks.shared_log import write_shared_log
from loglens.sinks.typed_log import read_typed_log, write_typed_log
from loglens.sources.tables import LOG_LINE_KEY, access_log

K = LOG_LINE_KEY


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log(spark, tables_dir)


def access_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client, request time, method and target of every line with seven fields."""
    return logs.access_log_records(_log(spark, tables_dir), line_key=K)


def ip_count_last_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per last dotted quad on each line (``''`` when none)."""
    return logs.ip_count_last_address(_log(spark, tables_dir), line_key=K)


def image_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of jpg, gif and other request targets."""
    return logs.image_request_count(_log(spark, tables_dir), line_key=K)


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status word (second-to-last word of the line)."""
    return logs.status_code_counts(_log(spark, tables_dir), line_key=K)


def client_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client field: requests, status-200 requests and image classes."""
    return logs.client_summary(_log(spark, tables_dir), line_key=K)


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest client fields, ranked."""
    return logs.top_clients(_log(spark, tables_dir), line_key=K)


def monthly_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged month of the year."""
    return logs.monthly_request_count(_log(spark, tables_dir), line_key=K)


def hourly_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged hour of the day."""
    return logs.hourly_request_count(_log(spark, tables_dir), line_key=K)


def month_hour_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged month, hour and client field."""
    return logs.month_hour_ip_count(_log(spark, tables_dir), line_key=K)


def year_month_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged year, month and client field."""
    return logs.year_month_ip_count(_log(spark, tables_dir), line_key=K)


def monthly_image_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image classes per logged month."""
    return logs.monthly_image_request_count(_log(spark, tables_dir), line_key=K)


def monthly_status_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged month and status word."""
    return logs.monthly_status_count(_log(spark, tables_dir), line_key=K)


def daily_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged local calendar date."""
    return logs.daily_request_count(_log(spark, tables_dir), line_key=K)


def distinct_clients_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client fields per logged month."""
    return logs.distinct_clients_per_month(_log(spark, tables_dir), line_key=K)


def subnet_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct addresses per IPv4 /24 network."""
    return logs.subnet_request_count(_log(spark, tables_dir), line_key=K)


def request_method_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per parsed request method."""
    return logs.request_method_count(_log(spark, tables_dir), line_key=K)


def uri_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per parsed request target."""
    return logs.uri_request_count(_log(spark, tables_dir), line_key=K)


def top_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most requested targets, ranked."""
    return logs.top_uris(_log(spark, tables_dir), line_key=K)


def not_found_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty targets most often answered with 404, ranked."""
    return logs.not_found_targets(_log(spark, tables_dir), line_key=K)


def bytes_served_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and response bytes per logged month."""
    return logs.bytes_served_per_month(_log(spark, tables_dir), line_key=K)


def utc_hourly_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour of the day."""
    return logs.utc_hourly_request_count(_log(spark, tables_dir), line_key=K)


def utc_hour_request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC calendar hour (``hour_start`` timestamp)."""
    return logs.utc_hour_request_count(_log(spark, tables_dir), line_key=K)


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client field: first and last request instant and timed requests."""
    return logs.client_first_last_seen(_log(spark, tables_dir), line_key=K)


def hourly_visit_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits started per UTC hour of the day (30-minute inactivity gap)."""
    return logs.hourly_visit_starts(_log(spark, tables_dir), line_key=K)


def status_class_per_utc_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour of the day and status class."""
    return logs.status_class_per_utc_hour(_log(spark, tables_dir), line_key=K)


def referrer_host_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referrer host."""
    return logs.referrer_host_count(_log(spark, tables_dir), line_key=K)


def user_agent_product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per user-agent product token."""
    return logs.user_agent_product_count(_log(spark, tables_dir), line_key=K)


def client_visit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client field: timed requests and visits (30-minute inactivity gap)."""
    return logs.client_visit_count(_log(spark, tables_dir), line_key=K)


def error_client_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client field: 4xx and 5xx answers."""
    return logs.error_client_count(_log(spark, tables_dir), line_key=K)


def client_bytes_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client field: requests and response bytes."""
    return logs.client_bytes_served(_log(spark, tables_dir), line_key=K)


def hot_client_share_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged month: the busiest client field and its share."""
    return logs.hot_client_share_per_month(_log(spark, tables_dir), line_key=K)


def daily_top_client_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged local date: the busiest client field and its share."""
    return logs.daily_top_client_share(_log(spark, tables_dir), line_key=K)


def monthly_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents each monthly collection receives from one monthly load."""
    return logs.monthly_document_counts(_log(spark, tables_dir), line_key=K)


def malformed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the lines that some log job must drop aside in their own table, with a flag per reason."""
    table = new_folder(spark, "malformed-lines")
    quality.malformed_log_lines(_log(spark, tables_dir), line_key=K).write.parquet(table)
    return spark.read.parquet(table)


def log_file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, copies, blank lines and unusable lines."""
    return quality.log_file_quality_summary(_log(spark, tables_dir))


def ip_key_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose three client keys differ."""
    return quality.ip_key_disagreement(_log(spark, tables_dir), line_key=K)


def redelivered_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return quality.redelivered_log_rows(_log(spark, tables_dir), line_key=K)


def approx_distinct_clients_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client fields per logged month."""
    return approx.approx_distinct_clients_per_month(_log(spark, tables_dir))


def approx_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client fields with at least 1% of all lines."""
    return approx.approx_top_clients(_log(spark, tables_dir), line_key=K)


def approx_response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of response size per logged month."""
    return approx.approx_response_size_quantiles(_log(spark, tables_dir), line_key=K)


def sample_log_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                     seed: int = 42) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the distinct lines."""
    return approx.sample_lines(_log(spark, tables_dir), fraction, seed, line_key=K)


def client_subnet_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPv4 prefixes with at least 1% of lines beyond their heavy sub-networks."""
    return approx.client_subnet_heavy_hitters(_log(spark, tables_dir), line_key=K)


def visit_path_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often clients go from one target straight to the next within a visit."""
    return logs.visit_path_steps(_log(spark, tables_dir))


def typed_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table and the quarantine of unparsed lines; returns the typed rows."""
    path = new_folder(spark, "typed-log")
    write_typed_log(_log(spark, tables_dir), path)
    return read_typed_log(spark, path)


def merged_daily_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one chronological log for each UTC day; returns its lines with their positions."""
    return write_daily_log(_log(spark, tables_dir), new_folder(spark, "merged-log"))


# Counting jobs whose usual input is a log folder also run on the table.


def ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per first-four-words client key."""
    return logs.ip_count(_log(spark, tables_dir), line_key=K)


def status_count(spark: SparkSession, tables_dir: str, code: str = "200") -> DataFrame:
    """Lines whose status word equals ``code``."""
    return logs.status_count(_log(spark, tables_dir), code, line_key=K)


def monthly_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged month and client field."""
    return logs.monthly_ip_count(_log(spark, tables_dir), line_key=K)


def hourly_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged hour and client field."""
    return logs.hourly_ip_count(_log(spark, tables_dir), line_key=K)


def client_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the clients first seen in a UTC month, how many come back in each later month."""
    return clients.cohort_retention(_log(spark, tables_dir))


def client_peak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's most requests within any 60 minutes, to choose an hourly rate limit."""
    return clients.peak_rate(_log(spark, tables_dir), line_key=K)


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of clients and user names linked by authenticated requests, to trace shared accounts."""
    return clients.linked_accounts(_log(spark, tables_dir))


def pseudonymous_access_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the log that can be shared; returns it.

    Copies made with one ``secret`` use the same pseudonyms. Without one a random
    secret is drawn, and nobody can link this copy to another.
    """
    path = new_folder(spark, "shared-log")
    write_shared_log(_log(spark, tables_dir), path, secret or token_hex(32))
    return spark.read.parquet(path)
