import pytest

from loglens.operators import logs
from tests.fixtures import log_frame

K = ("log_file", "line_no")


@pytest.fixture(scope="module")
def log(spark):
    # Lines 1, 5 and 13 are delivered a second time.
    return log_frame(spark, copies=(0, 4, 12))


def test_copies_count_once(spark, log):
    assert dict(logs.ip_count(log, line_key=K).collect()) == {
        "192.0.2.1": 2, "192.0.2.2": 2, "192.0.2.3": 1, "host.example.com.05": 1, "192.0.2.4": 1,
        "192.0.2.5": 1, "192.0.2.6": 1, "192.0.2.7": 1, "2001.db8.1.07": 1, "192.0.2.8": 1}
    assert sum(r.cnt for r in logs.ip_count_last_address(log, line_key=K).collect()) == 14


def test_status_counts(spark, log):
    assert logs.success_count(log, line_key=K).collect() == [("200", 6)]
    assert logs.status_count(log, "404", line_key=K).collect() == [("404", 1)]
    assert logs.status_count(log, "304", line_key=K).collect() == []
    with pytest.raises(ValueError):
        logs.status_count(log, "")


def test_image_classes(spark, log):
    assert tuple(logs.image_request_count(log, line_key=K).first()) == (2, 2, 7)
    empty = log.limit(0)
    assert tuple(logs.image_request_count(empty, line_key=K).first()) == (0, 0, 0)


def test_month_and_hour_buckets(spark, log):
    months = dict(logs.monthly_request_count(log, line_key=K).collect())
    assert months == {1: 3, 2: 1, 3: 1, 4: 2, 7: 1, 8: 1}
    hours = dict(logs.hourly_request_count(log, line_key=K).collect())
    assert hours == {4: 2, 23: 1, 0: 1, 10: 2, 11: 1, 12: 1, 13: 1}
    per_ip = {(r.month, r.ip): r.cnt for r in logs.monthly_ip_count(log, line_key=K).collect()}
    assert per_ip[(4, "192.0.2.1")] == 2 and per_ip[(1, "host.example.com")] == 1


def test_monthly_documents(spark, log):
    counts = dict(logs.monthly_document_counts(log, line_key=K).collect())
    assert counts == {"LOG_01": 3, "LOG_04": 2, "LOG_02": 1, "LOG_03": 1, "LOG_07": 1, "LOG_08": 1}
    assert logs.access_log_records(log, line_key=K).count() == 12


def test_utc_hours(spark, log):
    hours = dict(logs.utc_hourly_request_count(log, line_key=K).collect())
    # 04:20 -0400 is 08 UTC, 04:59 +0900 is 19 UTC of the day before, 23:30
    # -0700 is 06 UTC, 00:00:01 -0700 is 07 UTC.
    assert hours[8] == 1 and hours[19] == 1 and hours[6] == 1 and hours[7] == 1
    # Lines 8, 9, 12, 13 and 14 have no valid time (12 by its double space).
    assert sum(hours.values()) == 9


def test_ranked_reports(spark, log):
    top = [tuple(r) for r in logs.top_clients(log, line_key=K, k=3).collect()]
    assert top == [(1, "192.0.2.1", 2), (2, "192.0.2.2", 2), (3, "192.0.2.3", 1)]
    share = {r.month: r for r in logs.hot_client_share_per_month(log, line_key=K).collect()}
    assert share[1].requests == 3 and share[1].top_ip == "192.0.2.3" and share[1].top_cnt == 1
    assert share[4].top_share == 1.0


def test_response_fields(spark, log):
    errors = {r.ip: (r.client_errors, r.server_errors) for r in logs.error_client_count(log, line_key=K).collect()}
    assert errors == {"192.0.2.2": (1, 0), "192.0.2.3": (1, 0), "192.0.2.6": (0, 1), "192.0.2.7": (1, 0)}
    served = {r.month: (r.requests, r.bytes) for r in logs.bytes_served_per_month(log, line_key=K).collect()}
    assert served[4] == (2, 576) and served[8] == (1, 0)


@pytest.mark.parametrize("op, bad", [
    ("status_code_counts", [13, 14]),
    ("monthly_ip_count", [13, 14]),
    ("hourly_ip_count", [9, 13, 14]),
    ("access_log_records", [13, 14]),
])
def test_fail_on_malformed_lines_only(spark, op, bad):
    from tests.fixtures import LOG_LINES
    fn = getattr(logs, op)
    good = [line for i, line in enumerate(LOG_LINES, 1) if i not in bad]
    assert fn(log_frame(spark, good), line_key=K, on_malformed="fail").count() > 0
    for i in bad:
        one = log_frame(spark, [LOG_LINES[i - 1]])
        assert fn(one, line_key=K).count() == 0
        with pytest.raises(Exception, match="malformed log line"):
            fn(one, line_key=K, on_malformed="fail").collect()


def test_line_of_spaces_is_skipped_not_malformed(spark):
    df = log_frame(spark, ["   "])
    assert logs.monthly_ip_count(df, line_key=K, on_malformed="fail").count() == 0


def test_visits_cross_bucket_edges(spark):
    # Made-up requests from one client: 23:50 and 00:10 (across an hour and a
    # day) are one visit; 01:00 starts another; a copy of a line adds nothing.
    stamps = ["31/Dec/2021:23:50:00 +0000", "01/Jan/2022:00:10:00 +0000", "01/Jan/2022:01:00:00 +0000"]
    lines = [f'10.0.0.1 - - [{s.split()[0]} {s.split()[1]}] "GET / HTTP/1.1" 200 1' for s in stamps]
    df = log_frame(spark, lines, copies=(1,))
    for bucket in (60, 600, 3600, 86400):
        got = logs.client_visit_count(df, line_key=K, bucket_seconds=bucket).collect()
        assert [tuple(r) for r in got] == [("10.0.0.1", 3, 2)]


def test_image_counters_ride_along_a_write(spark, tmp_path):
    observed, counters = logs.observe_image_requests(log_frame(spark))
    observed.select("line").write.text(str(tmp_path / "copy"))
    assert counters.get == {"jpg": 2, "gif": 2, "other": 7}
