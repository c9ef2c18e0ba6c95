"""A client with a third of all lines and a line delivered hundreds of times.

The inputs are made up for the test. Results are checked against a plain
Python count, and the plans must pre-aggregate before each exchange.
"""

from collections import Counter

from loglens.operators import logs
from tests.fixtures import log_frame

K = ("log_file", "line_no")


def _lines():
    lines = []
    for i in range(3000):
        client = "203.0.113.45" if i % 3 == 0 else f"10.0.{i % 7}.{i % 251}"
        month = ["Jan", "Feb", "Mar"][i % 3]
        lines.append(f'{client} - - [0{1 + i % 9}/{month}/2021:1{i % 10}:00:00 +0000] "GET /p{i % 5}.jpg HTTP/1.1" 200 {i}')
    return lines


def test_hot_client_and_many_copies(spark):
    lines = _lines()
    df = log_frame(spark, lines, copies=[0] * 500 + [1] * 3)
    got = dict(logs.ip_count(df, line_key=K).collect())
    assert got == dict(Counter(".".join(line.split(" ")[0].split(".")) for line in lines))
    assert got["203.0.113.45"] == 1000
    monthly = {(r.month, r.ip): r.cnt for r in logs.monthly_ip_count(df, line_key=K).collect()}
    assert monthly[(1, "203.0.113.45")] == 1000 and sum(monthly.values()) == 3000
    plan = logs.ip_count(df, line_key=K)._jdf.queryExecution().executedPlan().toString()
    # Each exchange is fed by a partial aggregation.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 4


def test_visits_with_a_hot_client_second(spark):
    # Made-up burst: 1000 lines in one second from one client, plus two later
    # requests from it and one other client.
    burst = ['203.0.113.45 - - [01/Jan/2021:10:00:00 +0000] "GET / HTTP/1.1" 200 1'] * 1000
    later = ['203.0.113.45 - - [01/Jan/2021:10:20:00 +0000] "GET / HTTP/1.1" 200 1',
             '203.0.113.45 - - [01/Jan/2021:11:00:01 +0000] "GET / HTTP/1.1" 200 1',
             '10.0.0.1 - - [01/Jan/2021:10:00:00 +0000] "GET / HTTP/1.1" 200 1']
    df = log_frame(spark, burst + later)
    got = {r.ip: (r.requests, r.visits) for r in logs.client_visit_count(df, line_key=K).collect()}
    assert got == {"203.0.113.45": (1002, 2), "10.0.0.1": (1, 1)}
    plan = logs.client_visit_count(df, line_key=K)._jdf.queryExecution().executedPlan().toString()
    # Lines are pre-aggregated per client second before any window.
    assert plan.index("Window") < plan.rindex("HashAggregate")
