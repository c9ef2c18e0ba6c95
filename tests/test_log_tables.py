"""Typed entries, merged days, path steps and the search index on small inputs. All lines are made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators import logs, numbering, search
from loglens.scratch import LINE_PARTITIONS, saved, small_partitions
from loglens.sinks.daily_log import write_daily_log
from loglens.sinks.typed_log import read_quarantine, read_typed_log, write_typed_log
from tests.fixtures import log_frame

UTC = dt.timezone.utc
STAMP = "[03/Apr/2021:04:20:11 -0430]"
TIME = dt.datetime(2021, 4, 3, 8, 50, 11)

PARSED = {
    f'10.0.0.1 - - {STAMP} "GET /a HTTP/1.1" 200 512': ("10.0.0.1", None, TIME, "GET", "/a", "HTTP/1.1", 200, 512, None, None),
    f'h.example  x ann   {STAMP}  "GET /a b  c HTTP/1.1"  404   -   ': ("h.example", "ann", TIME, "GET", "/a b  c", "HTTP/1.1", 404, None, None, None),
    f'::1 - - - - "-" 408 0 "-" "a \\"b\\" \\\\"': ("::1", None, None, None, None, None, 408, 0, None, 'a \\"b\\" \\\\'),
    f'1 - - {STAMP} "" 200 1 "" "-"': ("1", None, TIME, None, None, None, 200, 1, "", None),
    f'1 - - {STAMP} "GET  H" 200 1': ("1", None, TIME, "GET", "", "H", 200, 1, None, None),
    f'\t"1 - - {STAMP} "é  $1 \\x" 200 {"9" * 18}': ('\t"1', None, TIME, "é ", "$1", "\\x", 200, int("9" * 18), None, None),
    f'1 - - {STAMP} "GET /{"x" * 9000}{chr(92) * 2000} H" 200 1': ("1", None, TIME, "GET", "/" + "x" * 9000 + "\\" * 2000, "H", 200, 1, None, None),
}
UNPARSED = [
    "", " ", "junk", f' 1 - - {STAMP} "GET / H" 200 1', f'1 - - {STAMP} "GET / H" 200', f'1 - - {STAMP} "GET / H" 20 1',
    f'1 - - {STAMP} "GET / H" 200 {"9" * 19}', f'1 - - {STAMP} "GET / H" 200 1 "ref"', f'1 - - {STAMP} "GET / H" 200 1 "r" "a" x',
    f'1 - - {STAMP} "GET / H\\" 200 1', f'1 - - {STAMP} "GET "/" H" 200 1', f'1 - {STAMP} "GET / H" 200 1', '1 - - -  - "GET / H" 200 1',
    *(f'1 - - [{t}] "GET / H" 200 1' for t in ("31/Feb/2021:04:20:11 +0000", "03/apr/2021:04:20:11 +0000", "03/Apr/2021:24:20:11 +0000",
                                             "03/Apr/2021:04:20:60 +0000", "03/Apr/2021:04:20:11  +0000", "03/Apr/2021:04:20:11 +000")),
]


def test_every_line_is_typed_or_set_aside(spark, tmp_path):
    lines = [*PARSED, *UNPARSED]
    write_typed_log(log_frame(spark, lines, copies=[0, 0, len(PARSED)]), str(tmp_path / "log"))
    typed = {r.line_no: tuple(r)[2:] for r in read_typed_log(spark, str(tmp_path / "log")).collect()}
    assert typed == {i + 1: want for i, want in enumerate(PARSED.values())}
    aside = [(r.line_no, r.line) for r in read_quarantine(spark, str(tmp_path / "log")).collect()]
    assert sorted(aside) == [(i + 1 + len(PARSED), line) for i, line in enumerate(UNPARSED)]


def test_one_of_the_typed_tables_may_be_empty(spark, tmp_path):
    write_typed_log(log_frame(spark, ["junk"]), str(tmp_path / "log"))
    assert read_typed_log(spark, str(tmp_path / "log")).count() == 0
    assert read_quarantine(spark, str(tmp_path / "log")).count() == 1


def _requests(spark, hot=3000):
    """Servers in two zones; one client sends most lines, some late, many in the same second."""
    start = dt.datetime(2021, 12, 31, 20, 0, 0)
    rows = []
    for i in range(hot):
        local = start + dt.timedelta(seconds=(i * 7 % hot) * 5)
        rows.append((f"node{i % 2}", i, f'10.0.0.{1 if i % 9 else i % 5} - - [{local:%d/%b/%Y:%H:%M:%S} {("-0100", "+0000")[i % 2]}] "GET /{i % 4} H" 200 1'))
    rows += [("node0", hot, "junk"), ("node0", hot + 1, ""), *rows[:50]]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string").repartition(5)


def _plain(df):
    """Distinct timed lines as ``(instant, log_file, line_no, line)``, in order."""
    timed = df.distinct().select(C.request_epoch_seconds("line").alias("t"), "log_file", "line_no", "line").where("t IS NOT NULL")
    return sorted(tuple(r) for r in timed.collect())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul"])
def test_days_are_merged_in_order(spark, tmp_path, zone):
    df = _requests(spark)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [tuple(r) for r in write_daily_log(df, str(tmp_path / "out")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    days = defaultdict(list)
    for t, *line in _plain(df):
        days[dt.datetime.fromtimestamp(t, UTC).date()].append(tuple(line))
    assert len(days) == 2
    assert sorted(got) == [(day, i + 1, *line) for day in sorted(days) for i, line in enumerate(days[day])]
    for day, lines in days.items():
        parts = sorted((tmp_path / "out" / "days" / f"day={day}").glob("part-*"))
        assert "".join(p.read_text() for p in parts).splitlines() == [line[-1] for line in lines]
    aside = "".join(p.read_text() for p in (tmp_path / "out" / "untimed").glob("part-*"))
    assert sorted(aside.split("\n")) == ["", "", "junk"]
    with pytest.raises(FileExistsError):
        write_daily_log(df, str(tmp_path / "out"))


@pytest.mark.parametrize("bucket", [60, 100_000])
def test_path_steps_cross_buckets_and_end_with_visits(spark, bucket):
    df = _requests(spark).where("line_no % 1000 < 400")
    want, last = Counter(), {}
    for t, _, _, line in _plain(df):
        client, target = line.split(" ")[0], line.split('"')[1].split(" ")[1]
        if client in last and t - last[client][0] <= 1800:
            want[last[client][1], target] += 1
        last[client] = t, target
    got = {(r.from_target, r.to_target): r.cnt for r in logs.visit_path_steps(df, bucket_seconds=bucket).collect()}
    assert got == want and sum(want.values()) > 1000
    visits = logs.client_visit_count(df, line_key=("log_file", "line_no")).agg(F.sum("requests") - F.sum("visits")).first()[0]
    assert sum(got.values()) == visits


def test_search_index_and_lookup(spark, tmp_path):
    rows = [("a", 1, "The fox, the FOX"), ("a", 2, "a fox"), ("b", 1, "the café"), ("c", 1, ""), ("c", 9, "the"), ("d", 1, "")]
    lines = spark.createDataFrame(rows, "play string, line_no bigint, line string")
    index = search.search_index(lines, "play")
    search.write_search_index(index, str(tmp_path / "index"))
    got = {(r.word, r.play): (r.cnt, r.lines, round(r.weight, 6)) for r in spark.read.parquet(str(tmp_path / "index")).collect()}
    # Four plays: "fox" in one of them, "the" in three.
    assert got["fox", "a"] == (3, [1, 2], 4.158883) and got["the", "a"] == (2, [1], 0.575364)
    assert got["caf", "b"] == (1, [1], 1.386294) and len(got) == 6
    best = search.search(spark, str(tmp_path / "index"), ["The", "fox"]).collect()
    assert [(r.play, r.found) for r in best] == [("a", 2), ("b", 1), ("c", 1)]


def test_whole_lines_are_shuffled_in_small_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    with small_partitions(spark):
        plan = spark.range(10).selectExpr("id % 3 AS k").distinct()._jdf.queryExecution().executedPlan().toString()
        assert f", {LINE_PARTITIONS})" in plan
    assert spark.conf.get(key, None) == before


def test_a_line_is_parsed_once(spark):
    """The pattern of a whole line stands once in the plan, not once for each field."""
    parsed = log_frame(spark).select(C.log_entry("line").alias("entry"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1


def test_numbering_drops_copies_without_another_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(numbering, "saved", lambda df, label: plans.append(df) or saved(df, label))
    df = spark.createDataFrame([(i % 50, i % 2) for i in range(200)], "n int, g int").repartition(4)
    numbered = numbering.number_rows(df, ["n"], ["g"], drop_copies=True)
    assert sorted(r.position for r in numbered.collect()) == sorted([*range(1, 26)] * 2)
    assert plans[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 0
