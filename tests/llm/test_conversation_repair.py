"""Repairs against an exhaustive search. All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

from loglens.llm.conversation_repair import repair, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def every_repair(turns):
    """The cheapest repair, ties by letters, from a search over all edits."""
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, letters, at, initials, out = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(initials):
            return letters, out
        roles = ("user", "assistant")
        if len(initials) <= len(turns) + 2:
            for role in roles:
                heapq.heappush(waiting, (cost + 2, letters + "I", at, initials + role[0], (*out, role)))
        if at < len(turns):
            role, fault, _ = turns[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, initials, out))
            if fault in (None, "truncated"):
                cost += fault is not None
                heapq.heappush(waiting, (cost, letters + "K", at + 1, initials + role[:1], (*out, role)))
                for new in roles:
                    heapq.heappush(waiting, (cost + 2, letters + "R", at + 1, initials + new[0], (*out, new)))


def test_cheapest_edits_and_ties():
    draw = random.Random(6)
    for _ in range(400):
        turns = [(draw.choice(["user", "user", "assistant", "system", " "]),
                  draw.choice([None, None, None, "truncated", "blank", "duplicate"]), i) for i in range(draw.randint(0, 5))]
        found = list(repair(turns))
        assert ("".join(f[0] for f in found), tuple(f[1] for f in found if f[0] != "D")) == every_repair(turns)


def test_edits_leave_before_a_long_conversation_ends():
    read = 0

    def turns():
        nonlocal read
        for i in range(10000):
            read = i
            yield ("user" if i % 9 == 4 else ("user", "assistant")[i % 2]), None, i

    most = max(read - turn for _, _, turn in repair(turns()) if turn is not None)
    assert most < 30


def report(spark, rows, schema="conv_id bigint, turn int, role string, text string"):
    return {r.conv_id: r for r in repair_report(repaired_turns(spark.createDataFrame(rows, schema))).collect()}


def test_faults_and_digests(spark):
    rows = [(1, 4, "user", "Hi."), (1, 5, "assistant", "Yes!"), (1, 5, "assistant", "Yes!"), (1, 8, "user", "More"), (1, 9, "assistant", " \n"),
            (2, None, None, None), (None, 1, "system", "Be kind. "), (None, 2, "user", "Why?"), (3, 1, "user", "a."), (3, 1, "assistant", "b.")]
    got = report(spark, rows)
    r = got[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (2, 1, 1, 1, 1)
    assert (r.audit, r.cost) == ("KKDDD", 9)
    assert r.repaired_sha256 == sha256(b"user:Hi.\nassistant:Yes!").hexdigest()
    assert (got[2].audit, got[2].blank, got[2].gaps, got[2].repaired_sha256) == ("D", 1, 0, sha256(b"").hexdigest())
    assert (got[None].audit, got[None].cost) == ("KKI", 2)
    assert got[3].illegal == 0  # turns with one number are ordered by role


def test_a_hot_conversation_and_clashing_columns(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(6000)] + [(i, 0, "user", "Hi.", "x") for i in range(100, 200)]
    got = report(spark, rows, "conv_id bigint, turn int, role string, text string, fault string")
    assert len(got) == 101 and got[7].audit == "K" * 6000 and got[150].audit == "KI"
    assert report(spark, rows[:0] or [], "conv_id bigint, turn int, role string, text string") == {}
