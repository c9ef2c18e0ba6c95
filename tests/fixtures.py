"""Small inputs written for the tests, with the edge cases of real logs.

All lines are made up for the tests; addresses are documentation ranges.
"""

PROSE = [
    "The fox, the FOX; don't stop_me the 2024",
    "",
    "Café cafés 한글 Word word WORD",
]

LOG_LINES = [
    '192.0.2.1 - - [03/Apr/2021:04:20:11 -0400] "GET /a.jpg HTTP/1.1" 200 512',
    '192.0.2.1 - - [09/Apr/2022:04:59:59 +0900] "GET /B.GIF HTTP/1.1" 200 64',
    '192.0.2.2 - - [31/Jul/2021:23:30:00 -0700] "POST /form HTTP/1.1" 403 20',
    '192.0.2.2 - - [01/Aug/2021:00:00:01 -0700] "GET /a.jpg?v=2 HTTP/1.1" 304 -',
    '192.0.2.3 - - [05/Jan/2021:10:00:00 +0000] "GET /to/198.51.100.7 HTTP/1.1" 404 9',
    'host.example.com - - [05/Jan/2021:10:05:00 +0000] "GET /c.jpeg HTTP/1.1" 200 7',
    '192.0.2.4 - - [05/Jan/2021:11:00:00 +0000] "GET /d.png HTTP/1.1" 200 7 "-" "agent/5.0"',
    '192.0.2.5 - - - - "GET /e.gif HTTP/1.1" 200 3',
    '192.0.2.6 - - [05/jan/2021:24:00:00 +0000] "GET / HTTP/1.1" 500 1',
    '192.0.2.7 - - [06/Feb/2021:12:00:00 +0000] "-" 408 0',
    '2001:db8::1 - - [07/Mar/2021:13:00:00 +0000] "GET / HTTP/1.1" 200 5',
    '192.0.2.8  - - [08/May/2021:14:00:00 +0000] "GET /f.jpg HTTP/1.1" 200 6',
    'junk',
    '',
]

# Per line: first-four-words key, last dotted quad, status word, image class,
# month, hour. None means the job skips the line.
EXPECTED = [
    ("192.0.2.1", "192.0.2.1", "200", "jpg", 4, 4),
    ("192.0.2.1", "192.0.2.1", "200", "gif", 4, 4),
    ("192.0.2.2", "192.0.2.2", "403", "other", 7, 23),
    ("192.0.2.2", "192.0.2.2", "1", "other", 8, 0),
    ("192.0.2.3", "198.51.100.7", "404", "other", 1, 10),
    ("host.example.com.05", "", "200", "other", 1, 10),
    ("192.0.2.4", "192.0.2.4", "5", "other", 1, 11),
    ("192.0.2.5", "192.0.2.5", "200", "gif", None, None),
    ("192.0.2.6", "192.0.2.6", "500", "other", None, None),
    ("192.0.2.7", "192.0.2.7", "408", None, 2, 12),
    ("2001.db8.1.07", "", "200", "other", 3, 13),
    ("192.0.2.8", "192.0.2.8", "200", "jpg", None, None),
    (None, "", None, None, None, None),
    (None, "", None, None, None, None),
]


def log_frame(spark, lines=LOG_LINES, copies=()):
    """A raw log table of ``lines`` in one file, plus re-delivered copies of the
    rows whose 0-based indexes are in ``copies``."""
    rows = [("node000/access_log-2021-01.log", i + 1, line) for i, line in enumerate(lines)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")
