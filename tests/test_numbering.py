"""Row numbers against a plain sort, with one group that holds most rows."""

from collections import defaultdict

from loglens.operators.numbering import number_rows


def test_numbers_are_gap_free_in_each_group(spark):
    rows = [("hot", i * 7919 % 3001) for i in range(3001)] + [(None, 5), (None, None), ("b", 1), ("", 2)]
    df = spark.createDataFrame(rows, "grp string, at bigint").repartition(7)
    got = defaultdict(list)
    for grp, at, place, n in number_rows(df, ["at"], ["grp"], "place", total="n").collect():
        got[grp].append((place, at, n))
    for grp, found in got.items():
        want = sorted((at for g, at in rows if g == grp), key=lambda v: (v is not None, v))
        assert sorted(found) == [(i + 1, at, len(want)) for i, at in enumerate(want)]
    assert set(got) == {"hot", None, "b", ""}


def test_the_whole_table_in_one_order(spark):
    df = spark.range(5000).selectExpr("5000 - id as at").repartition(5)
    assert all(at == place for at, place in number_rows(df, ["at"]).collect())
    assert number_rows(df.where("at < 0"), ["at"]).count() == 0


def test_ties_and_repeated_rows_get_numbers_of_their_own(spark):
    df = spark.createDataFrame([("a", 1)] * 4, "grp string, at bigint")
    assert sorted(r.position for r in number_rows(df, ["at"], ["grp"]).collect()) == [1, 2, 3, 4]
