"""Word counts over text lines.

A word is a maximal run of ASCII letters, digits and ``_``; every other
character separates words. Tokenising is a built-in regex expression plus
``explode``, which stays inside whole-stage code generation; counting is a
partial aggregation, so each task ships one row per distinct word it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.ranking import by_count_then_key, top_k
from loglens.scratch import saved


def explode_words(df: DataFrame, col: str = "line", min_len: int = 1, lowercase: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``word`` (plus the ``keep`` columns).

    With ``lowercase`` A-Z become a-z; a word is kept if it has at least
    ``min_len`` characters. NULL lines give no words.
    """
    tokens = df.select(*keep, F.explode(C.words(col)).alias("word"))
    if lowercase:
        tokens = tokens.select(*keep, F.lower("word").alias("word"))
    if min_len > 1:
        tokens = tokens.where(F.length("word") >= min_len)
    return tokens


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Case-sensitive word frequency: ``word, cnt``."""
    return explode_words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def long_word_count(df: DataFrame, col: str = "line", min_len: int = 4) -> DataFrame:
    """Frequency of lower-cased words with at least ``min_len`` characters."""
    words = explode_words(df, col, min_len=min_len, lowercase=True)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(df: DataFrame, col: str = "line", k: int = 20) -> DataFrame:
    """The ``k`` most frequent case-sensitive words: ``rank, word, cnt``."""
    return top_k(word_count(df, col), k, by_count_then_key("cnt", "word"))


def word_count_per_file(df: DataFrame, file_col: str, col: str = "line") -> DataFrame:
    """Case-sensitive word frequency within each file: ``<file_col>, word, cnt``."""
    words = explode_words(df, col, keep=(file_col,))
    return words.groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_document_frequency(df: DataFrame, file_col: str, col: str = "line",
                            min_len: int = 4) -> DataFrame:
    """Per lower-cased long word: files that use it (``plays``) and total ``cnt``.

    Counted per ``(word, file)`` first, so the distinct-file count needs no
    second pass over the tokens.
    """
    words = explode_words(df, col, min_len=min_len, lowercase=True, keep=(file_col,))
    per_file = words.groupBy("word", file_col).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("n").cast("bigint").alias("cnt"),
    )


def text_line_count(df: DataFrame, file_col: str, col: str = "line") -> DataFrame:
    """Per file: ``lines`` (rows), ``nonblank`` (a character other than space or
    tab) and ``words``."""
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(col).rlike("[^ \t]")).alias("nonblank"),
        F.coalesce(F.sum(C.word_total(col)), F.lit(0)).cast("bigint").alias("words"),
    )


def line_count(df: DataFrame, col: str = "line_data") -> DataFrame:
    """One row ``cnt``: the non-NULL values of ``col``; 0 for an empty table."""
    return df.agg(F.count(F.col(col)).alias("cnt"))


def word_collocations(df: DataFrame, col: str = "line") -> DataFrame:
    """Neighbouring words of a line, lower-cased: ``first_word, second_word, cnt, lift``.

    ``lift`` is how many times more often the pair occurs than it would if
    second words were independent of first words. Pairs are counted once and
    stored; the words' own totals are sums over that much smaller table.
    """
    found = df.select(F.transform(C.words(col), F.lower).alias("words"))
    rest = F.greatest(F.size("words") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("words", 1, rest).alias("first_word"), F.slice("words", 2, rest).alias("second_word"))
    pairs = saved(found.select(F.inline(neighbours)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")), "word-pairs")
    total = F.lit(pairs.agg(F.sum("cnt")).first()[0]).cast("double")
    firsts = pairs.groupBy("first_word").agg(F.sum("cnt").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("cnt").alias("b"))
    lift = F.col("cnt") * total / (F.col("a").cast("double") * F.col("b"))
    return pairs.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "cnt", lift.alias("lift"))


def copy_differences(files: DataFrame, table: DataFrame, file_col: str = "line", table_col: str = "line_data") -> DataFrame:
    """Texts that two collections hold in different numbers: ``line, in_files, in_table``.

    Repeats count and order does not. Null equals no text; all nulls of the
    table make one row. Both sides are counted where they are read and meet in
    one shuffle.
    """
    one, none = F.lit(1), F.lit(0)
    both = (files.select(F.col(file_col).alias("line"), one.alias("f"), none.alias("t")).where(F.col("line").isNotNull())
            .union(table.select(F.col(table_col), none, one)))
    return both.groupBy("line").agg(F.sum("f").alias("in_files"), F.sum("t").alias("in_table")).where("in_files != in_table")
