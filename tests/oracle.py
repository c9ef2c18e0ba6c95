"""Compare a Spark result with oracle SQL run by DuckDB, as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("access_log", "play_lines", "comedies", "seq_records")


def connect(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same(df, con, sql):
    ref = con.execute(sql)
    assert df.columns == [d[0] for d in ref.description]
    got, want = rows(df.collect()), rows(ref.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def nan_free(x):
    return not (isinstance(x, float) and math.isnan(x))
