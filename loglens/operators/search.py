"""A search index of text files: which lines hold a word, and how much it says about a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.text import explode_words
from loglens.scratch import saved


def search_index(lines: DataFrame, file_col: str, line_no: str = "line_no", col: str = "line") -> DataFrame:
    """One row per word and file: ``word``, the file, ``cnt``, ``lines`` and ``weight``.

    Words are lower-cased (A-Z). ``lines`` holds the numbers of the lines with
    the word, ascending and each once. ``weight`` is ``cnt * ln(files / files
    with the word)``: 0 for a word of every file.

    Lines are gathered per word and file. The number of files of a word comes
    from the stored postings' word column alone, so common words move no text.
    """
    files = lines.select(file_col).distinct().count()
    words = explode_words(lines, col, lowercase=True, keep=(file_col, line_no))
    postings = saved(words.groupBy("word", file_col).agg(
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_set(line_no)).alias("lines")), "postings")
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    return postings.join(spread, "word").select(
        "word", file_col, "cnt", "lines", (F.col("cnt") * F.log(F.lit(float(files)) / F.col("_files"))).alias("weight"))


def write_search_index(index: DataFrame, path: str) -> None:
    """Store an index in word order, so that looking up a word reads only the files whose range holds it."""
    index.repartitionByRange(*index.columns[:2]).sortWithinPartitions(*index.columns[:2]).write.parquet(path)


def search(spark: SparkSession, path: str, words: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` files of a stored index that match ``words`` best: the file, ``found`` words and summed ``score``."""
    index = spark.read.parquet(path)
    found = index.where(F.col("word").isin([w.lower() for w in words]))
    file_col = index.columns[1]
    return (found.groupBy(file_col).agg(F.count(F.lit(1)).alias("found"), F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), F.desc("found"), file_col).limit(k))
