from loglens.operators import text
from tests.fixtures import PROSE


def _lines(spark, rows=PROSE):
    return spark.createDataFrame([(x,) for x in rows], "line string")


def test_word_count_golden(spark):
    got = dict(text.word_count(_lines(spark)).collect())
    ones = "2024 Caf FOX The WORD Word caf don fox s stop_me t word".split()
    assert got == {"the": 2, **{w: 1 for w in ones}}


def test_long_word_count_golden(spark):
    assert dict(text.long_word_count(_lines(spark)).collect()) == {"2024": 1, "stop_me": 1, "word": 3}


def test_word_tokens_sum_to_counts(spark):
    df = _lines(spark, PROSE * 3 + [None])
    tokens = text.explode_words(df).count()
    assert tokens == sum(r.cnt for r in text.word_count(df).collect()) == 3 * 15


def test_token_filters(spark):
    got = sorted(r.word for r in text.explode_words(_lines(spark), min_len=4, lowercase=True).collect())
    assert got == ["2024", "stop_me", "word", "word", "word"]


def test_line_count_counts_empty_not_null(spark):
    df = spark.createDataFrame([(x,) for x in PROSE + [None]], "line_data string")
    assert text.line_count(df).first().cnt == 3
    assert text.line_count(df.limit(0)).first().cnt == 0


def test_per_file_counts(spark):
    df = spark.createDataFrame([("a", "x y x"), ("a", ""), ("b", "x \t"), ("b", " \t ")],
                               "play_file string, line string")
    assert sorted(text.word_count_per_file(df, "play_file").collect()) == [("a", "x", 2), ("a", "y", 1), ("b", "x", 1)]
    stats = {r.play_file: tuple(r)[1:] for r in text.text_line_count(df, "play_file").collect()}
    assert stats == {"a": (2, 1, 3), "b": (2, 1, 1)}
    wide = spark.createDataFrame([("a", "Heart heart"), ("b", "HEART the")], "play_file string, line string")
    assert text.word_document_frequency(wide, "play_file").collect() == [("heart", 2, 3)]


def test_top_words_ranks_ties_by_bytes(spark):
    df = _lines(spark, ["b a B a b c"])
    assert [tuple(r) for r in text.top_words(df, k=3).collect()] == [(1, "a", 2), (2, "b", 2), (3, "B", 1)]
