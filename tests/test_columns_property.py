"""Every key expression against a plain-Python reading of the same rule, on
messy lines assembled from log fragments (all made up for the test)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.functions import columns as C

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
FRAGMENTS = [
    "10.0.0.1", "203.0.113.45", "host.example.com", "2001:db8::1", "-", "",
    "[03/Apr/2021:04:20:11", "[05/jan/2021:24:00:00", "[31/Dec/2022:23:59:59", "[7/May/21:1", "[09/Sep/",
    "-0700]", "+0900]", '"GET', '"POST', '"-"', "/a.jpg", "/B.GIF", "/to/198.51.100.7", "/x.jpg?v=2",
    'HTTP/1.1"', "200", "304", "404", "1234.5.6.7.8", '"Mozilla/5.0', '(X)"', "café", "\t", "a_b",
]


def _words(line):
    return re.findall(r"[A-Za-z0-9_]+", line)


def expected(line):
    w = _words(line)
    fields = line.rstrip(" ").split(" ")
    parts = fields[3].split("/") if len(fields) >= 4 else []
    month = MONTHS.index(parts[1]) + 1 if len(parts) >= 2 and parts[1] in MONTHS else None
    hour_text = parts[2][5:7] if len(parts) >= 3 else ""
    hour = int(hour_text) if re.fullmatch(r"[01][0-9]|2[0-3]", hour_text) else None
    quads = re.findall(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", line)
    quoted = line.split('"')
    pieces = quoted[1].rstrip(" ").split(" ") if len(quoted) >= 2 else []
    target = pieces[1] if len(pieces) >= 2 else None
    return (
        ".".join(w[:4]) if len(w) >= 4 else None,
        w[-2] if len(w) >= 2 else None,
        quads[-1] if quads else "",
        line.split(" ")[0],
        month,
        hour,
        target,
        len(fields) >= 7,
    )


lines = st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=12).map(
    lambda parts: " ".join(parts)) | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("  ".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=200))
def test_expressions_match_plain_python(spark, batch):
    df = spark.createDataFrame([(x,) for x in batch], "line string")
    got = df.select(
        C.first_four_words("line"), C.second_last_word("line"), C.last_dotted_quad("line"),
        C.client_field("line"), C.month_of("line"), C.hour_of("line"), C.request_target("line"),
        C.has_record("line"),
    ).collect()
    assert [tuple(r) for r in got] == [expected(x) for x in batch]
