"""Shared accounts, corrected deliveries and pseudonyms on small made-up logs, and on the tables."""

import hmac
import os
import random
import re

import pytest

from loglens.operators import clients, plays, text
from loglens.operators.groups import linked_groups
from loglens.plans import access_log
from loglens.sinks import corrections, shared_log


def _components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    return {frozenset(x for x in root if find(x) == r) for r in map(find, list(root))}


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_linked_groups_match_union_find(spark, shape):
    draw = random.Random(5)
    links = {"chain": [(i, i + 1) for i in range(300)], "hub": [(0, i) for i in range(300)] + [(900, 901), (901, 900), (7, 7)],
             "random": [(draw.randrange(200), draw.randrange(200)) for _ in range(150)]}[shape]
    rows = linked_groups(spark.createDataFrame([*links, (None, 3)], "a int, b int")).collect()
    found = {}
    for node, root in rows:
        found.setdefault(root, set()).add(node)
    assert len(rows) == sum(map(len, found.values()))
    assert set(map(frozenset, found.values())) == _components(links)
    assert linked_groups(spark.createDataFrame([], "a int, b int")).count() == 0


def test_linked_accounts(spark, tables):
    lines = ["c1 - ann [x", "c2 - ann - -", "c2 - bob [x", "ann - eve [x", "c9 - - [x", "c8 - zed x", " - tom [x", "c7 - tom", ""]  # made up
    got = clients.linked_accounts(spark.createDataFrame([(x,) for x in lines * 2], "line string")).collect()
    assert sorted(map(tuple, got)) == [
        ("client", "ann", "eve", 1, 1), ("client", "c1", "ann", 2, 2), ("client", "c2", "ann", 2, 2),
        ("user", "ann", "ann", 2, 2), ("user", "bob", "ann", 2, 2), ("user", "eve", "eve", 1, 1)]
    split = [r.line.rstrip(" ").split(" ") for r in spark.read.parquet(f"{tables}/access_log.parquet").select("line").collect()]
    links = {(("client", f[0]), ("user", f[2])) for f in split if len(f) > 3 and f[0] and f[2] not in ("", "-") and (f[3] == "-" or f[3][:1] == "[")}
    want = {}
    for group in _components(links):
        users = [name.encode() for kind, name in group if kind == "user"]
        for member in group:
            want[member] = (min(users).decode(), len(group) - len(users), len(users))
    assert {(r.kind, r.name): (r.group_user, r.clients, r.users) for r in access_log.linked_account_groups(spark, tables).collect()} == want


def test_corrections_replace_only_what_changed(spark, tmp_path):
    def delivery(rows):
        return spark.createDataFrame([(f, n, ip, "t", "GET", "/") for f, n, ip in rows], "log_file string, line_no bigint, ip string, reqTime string, reqMethod string, reqURI string")

    def stored():
        return sorted(map(tuple, corrections.read_corrected(spark, path).select("log_file", "line_no", "ip").collect()))

    path = str(tmp_path / "log")
    first = [("a/1", 1, "x"), ("a/1", 2, "x"), ("b=/2", 1, "x"), ("c", 1, "x")]
    second = [("a/1", 1, "x"), ("a/1", 2, "new"), ("b=/2", 1, "x"), ("d", 5, "x")]
    assert stored() == []
    assert {r.change for r in corrections.merge_delivery(delivery(first), path).collect()} == {"inserted"}
    assert stored() == first
    changes = {(r.log_file, r.line_no): (r.change, r.ip) for r in corrections.merge_delivery(delivery(second), path).collect()}
    assert changes == {("a/1", 1): ("unchanged", "x"), ("a/1", 2): ("updated", "new"), ("b=/2", 1): ("unchanged", "x"), ("c", 1): ("deleted", None), ("d", 5): ("inserted", "x")}
    assert stored() == second
    assert len(os.listdir(f"{path}/documents/version=2")) < 8 and not any("b" in f.partition("=")[2][:1] for f in os.listdir(f"{path}/documents/version=2") if "=" in f)
    assert {r.change for r in corrections.merge_delivery(delivery(second), path).collect()} == {"unchanged"}
    assert os.listdir(f"{path}/places") and not os.path.exists(f"{path}/documents/version=3")


def test_pseudonyms_and_masked_addresses(spark, tables):
    log = access_log.pseudonymous_access_log(spark, tables, "made-up secret")
    raw = {(r.log_file, r.line_no): r.line for r in spark.read.parquet(f"{tables}/access_log.parquet").collect()}
    rows = log.collect()
    assert len(rows) == len(raw)
    from hashlib import sha256
    key = sha256(b"made-up secret").digest()
    for r in rows:
        line = raw[r.log_file, r.line_no]
        start = re.search(r' [\["]', line)
        assert r.content == (re.sub(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", "*", line[start.end() - 1:]) if start else "")
        assert r.client_id == hmac.new(key, line.split(" ")[0].encode(), "sha256").hexdigest()
    with pytest.raises(ValueError):
        shared_log.write_shared_log(log, "unused", "")


def test_speeches_cross_buckets(spark):
    lines = ["lost", "ACT I. SCENE I.", "lost too", " ANNA. ", "one", "", "[She sits]", " two ", "Exeunt.", "three", "B C.", "ACT II.", "lost", "ANNA.", "Anna."]
    df = spark.createDataFrame([("p", i, x) for i, x in enumerate(lines)] + [("q", 5, "X."), ("q", 9, "hey")], "play_file string, line_no bigint, line string")
    for size in (1, 4, 100):
        got = sorted(map(tuple, plays.speeches(df, bucket_lines=size).collect()), key=str)
        assert got == [("p", 1, "ACT I. SCENE I.", "ANNA", 3, "one\n two \nthree"), ("p", 2, "ACT I. SCENE I.", "B C", 0, ""),
                       ("p", 3, "ACT II.", "ANNA", 1, "Anna."), ("q", 1, None, "X", 1, "hey")]


def test_pairs_and_copies_of_odd_lines(spark):
    lines = spark.createDataFrame([("No no-NO",), ("one",), ("",), (None,)], "line string")
    assert [tuple(r) for r in text.word_collocations(lines).collect()] == [("no", "no", 2, 1.0)]
    assert text.word_collocations(lines.limit(0)).count() == 0
    table = spark.createDataFrame([("",), ("",), ("one",), (None,), (None,)], "line_data string")
    got = {tuple(r) for r in text.copy_differences(lines, table).collect()}
    assert got == {("", 1, 2), (None, 0, 2), ("No no-NO", 1, 0)}
