"""The manifest against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loglens.llm import merkle

SCHEMA = "source string, doc_id bigint, text string, root string, place int"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and each leaf's neighbours, level by level."""
    proofs, under, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(at, min(at + 16, len(level))) for at in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append("".join(level[j] for j in run if j != i))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        level = [digest(level[i] for i in run) for run in runs]
    return level[0], proofs


def proved(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    return merkle.manifest(df.repartition(3), "source", "doc_id", "leaf")


def test_trees_of_every_size(spark):
    # One source holds most rows and needs several blocks; others have one row, or no name.
    sizes = {"hot": 4500, None: 17, "": 16, "é": 1, "z": 257}
    rows = [(s, i * 3, f"text {i}", "clash", 1) for s, n in sizes.items() for i in range(n)]
    got = {(r.source, r.doc_id): r for r in proved(spark, rows).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof")))
           .withColumn("sum", merkle.proof_digest(F.col("proof"))).collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([got[s, i * 3].leaf for i in range(sizes[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    for at, s in enumerate(order):
        for i in range(sizes[s]):
            r = got[s, i * 3]
            assert (r.subroot, r.root, r.again, r.place) == (trees[s][0], root, root, 1)
            assert r.sum == digest(trees[s][1][i] + above[at])


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [("a", i, "Text", None, None) for i in range(40)]
    changed = proved(spark, rows).withColumn("text", F.lower("text")).withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    assert changed.where(merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 0


def test_row_digests_tell_null_from_text(spark):
    rows = [(None, None, None, None, None), ("-", 1, "", None, None), ("ü", 23, "a:b", None, None)]
    got = [r[0] for r in spark.createDataFrame(rows, SCHEMA).select(merkle.row_digest("doc_id", "source", "text")).collect()]
    assert got == [digest(["---"]), digest(["1:1", "1:-", "0:"]), digest(["2:23", "2:ü", "3:a:b"])]


@pytest.mark.parametrize("rows, count", [([], 0), ([("a", 1, "x", None, None)] * 3, 3), ([(None, None, None, None, None)], 1)])
def test_odd_tables(spark, rows, count):
    found = proved(spark, rows)
    assert found.count() == count
    assert found.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
