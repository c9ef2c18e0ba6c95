"""Estimates within their stated error of the exact answers, and the sample's laws."""

import math

import pytest
from pyspark.sql import functions as F

from loglens.operators import approx, logs, text
from loglens.sources.tables import access_log, play_lines

K = ("log_file", "line_no")


@pytest.fixture(scope="module")
def log(spark, tables):
    return access_log(spark, tables)


def test_distinct_clients_within_five_percent(spark, log):
    exact = dict(logs.distinct_clients_per_month(log, line_key=K).collect())
    est = dict(approx.approx_distinct_clients_per_month(log).collect())
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_words_within_two_percent(spark, tables):
    plays = play_lines(spark, tables)
    exact = text.word_count(plays).count()
    est = approx.approx_distinct_words(plays).first().words_estimate
    assert abs(est - exact) <= 0.02 * exact


def test_top_clients_threshold(spark, log):
    counts = logs.client_lines(log, line_key=K).groupBy("ip").count()
    n = logs.client_lines(log, line_key=K).count() + log.where(F.substring_index("line", " ", 1) == "") \
        .select(*K).distinct().count()
    got = {r.ip: r.cnt_estimate for r in approx.approx_top_clients(log, line_key=K).collect()}
    for r in counts.collect():
        if r["count"] >= 0.01 * n:
            assert r.ip in got and abs(got[r.ip] - r["count"]) <= 0.05 * r["count"]
        if r["count"] < 0.005 * n:
            assert r.ip not in got
    assert "203.0.113.45" in got


def test_size_quantile_ranks(spark, log):
    from loglens.functions import columns as C
    sizes = (log.select(*K, C.month_of("line").alias("month"), C.response_size("line").alias("size"))
             .where("month IS NOT NULL AND size IS NOT NULL").distinct())
    by_month = {}
    for r in sizes.select("month", "size").collect():
        by_month.setdefault(r.month, []).append(r.size)
    for r in approx.approx_response_size_quantiles(log, line_key=K).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.sized == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_repeatable_and_sized(spark, log):
    a = approx.sample_lines(log, 0.01, seed=7)
    b = approx.sample_lines(log.repartition(13).unionByName(log.limit(500)), 0.01, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = log.select(*K).distinct().count()
    got = a.count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert a.select(*K).distinct().count() == got
    assert sorted(approx.sample_lines(log, 0.01, seed=8).collect()) != sorted(a.collect())


def test_heavy_hitters_residuals(spark, log):
    got = approx.client_subnet_heavy_hitters(log, line_key=K).collect()
    assert got and sum(r.residual for r in got) <= log.select(*K).distinct().count()
    assert {r.prefix_len for r in got} <= {32, 24, 16, 8}
    assert "203.0.113.45/32" in {r.prefix for r in got}


def _brute_force_hhh(counts, share):
    """Plain-Python hierarchical heavy hitters over {address int: lines}."""
    total = sum(counts.values())
    threshold = share * total
    chosen, level = [], dict(counts)
    for length, shorter in ((32, 24), (24, 16), (16, 8), (8, None)):
        picked = {net: r for net, r in level.items() if r >= threshold}
        chosen += [(net << (32 - length), length, r) for net, r in picked.items()]
        if shorter is None:
            break
        nxt = {}
        for net, r in level.items():
            if net not in picked:
                nxt[net >> (length - shorter)] = nxt.get(net >> (length - shorter), 0) + r
        level = nxt
    return sorted((f"{a >> 24}.{a >> 16 & 255}.{a >> 8 & 255}.{a & 255}/{n}", n, r) for a, n, r in chosen)


def test_heavy_hitters_at_every_level(spark):
    from tests.fixtures import log_frame

    # Made-up clients: one hot address, a busy /24 of many quiet hosts, a busy
    # /16 spread over many /24s, a busy /8, and background noise.
    weights = {"10.1.1.1": 300}
    weights.update({f"10.2.2.{h}": 4 for h in range(1, 101)})
    weights.update({f"10.3.{n}.{h}": 1 for n in range(1, 61) for h in range(1, 6)})
    weights.update({f"11.{a}.{b}.1": 1 for a in range(1, 41) for b in range(1, 11)})
    weights.update({f"{a}.9.9.9": 1 for a in range(100, 300) if a < 256})
    lines = [f'{ip} - - [01/Jan/2021:00:00:00 +0000] "GET / HTTP/1.1" 200 1'
             for ip, n in weights.items() for _ in range(n)]
    got = sorted(tuple(r) for r in approx.client_subnet_heavy_hitters(log_frame(spark, lines), line_key=K).collect())
    as_int = {sum(int(o) << s for o, s in zip(ip.split("."), (24, 16, 8, 0))): n for ip, n in weights.items()}
    expected = _brute_force_hhh(as_int, 0.01)
    assert got == expected
    assert {n for _, n, _ in got} == {32, 24, 16, 8}
