from pyspark.sql import functions as F

from loglens.functions import columns as C
from tests.fixtures import EXPECTED, LOG_LINES, log_frame


def test_log_line_keys(spark):
    df = log_frame(spark).orderBy("line_no")
    got = df.select(
        C.first_four_words("line"), C.last_dotted_quad("line"), C.second_last_word("line"),
        C.image_class(C.request_target("line")), C.month_of("line"), C.hour_of("line"),
    ).collect()
    assert [tuple(r) for r in got] == EXPECTED


def test_records_of_odd_lines(spark):
    df = log_frame(spark).orderBy("line_no")
    rec = C.record_fields("line")
    rows = df.select("line_no", C.has_record("line").alias("ok"), *[v.alias(k) for k, v in rec.items()]).collect()
    by_no = {r.line_no: r for r in rows}
    assert [r.line_no for r in rows if not r.ok] == [13, 14]
    assert tuple(by_no[1])[2:] == ("192.0.2.1", "03/Apr/2021:04:20:11", "GET", "/a.jpg")
    assert tuple(by_no[8])[2:] == ("192.0.2.5", "", "GET", "/e.gif")
    assert tuple(by_no[10])[2:] == ("192.0.2.7", "06/Feb/2021:12:00:00", '-"', "408")
    assert tuple(by_no[12])[2:] == ("192.0.2.8", "", "0000]", '"GET')


def test_utc_instant_ignores_session_zone(spark):
    df = spark.createDataFrame([(LOG_LINES[2],), (LOG_LINES[8],), (LOG_LINES[7],)], "line string")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Seoul"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        epochs = [r[0] for r in df.select(C.request_epoch_seconds("line")).collect()]
        # 31/Jul/2021:23:30:00 -0700 is 2021-08-01 06:30:00 UTC; hour 24 and
        # a missing time give no instant.
        assert epochs == [1627799400, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_real_dates_only(spark):
    # Made-up log lines: an impossible date, a leap day and minute 61.
    lines = ['a - - [30/Feb/2021:10:00:00 +0000] "GET / HTTP/1.1" 200 1',
             'a - - [29/Feb/2020:10:00:00 +0000] "GET / HTTP/1.1" 200 1',
             'a - - [01/Jan/2021:10:61:00 +0000] "GET / HTTP/1.1" 200 1']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(C.logged_date("line").cast("string"), C.request_epoch_seconds("line")).collect()
    assert got[0][0] is None and got[0][1] is None
    assert got[1][0] == "2020-02-29" and got[1][1] is not None
    assert got[2][0] == "2021-01-01" and got[2][1] is None


def test_ipv4_octets(spark):
    df = spark.createDataFrame([("010.0.5.9",), ("256.1.1.1",), ("1.2.3",), ("a.b.c.d",)], "c string")
    got = [r[0] for r in df.select(C.ipv4_octets(F.col("c"))).collect()]
    assert got == [[10, 0, 5, 9], None, None, None]


def test_quoted_fields_on_very_long_lines(spark):
    # Made-up line with a 200,000-character target and an escaped quote in the agent.
    line = '10.0.0.1 - - [01/Jan/2021:00:00:00 +0000] "GET /' + "a" * 200_000 + \
        ' HTTP/1.1" 200 5 "https://Ref.Example.com/x" "agent/2.0 \\"beta\\""'
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(C.referrer_host("line"), C.agent_product("line"), F.size(C.quoted_fields("line"))).first()
    assert tuple(got) == ("ref.example.com", "agent", 3)
