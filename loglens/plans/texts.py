"""Jobs over the play-text tables in ``tables_dir`` and the catalog table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import approx, plays, search, text
from loglens.scratch import new_folder
from loglens.sources.tables import catalog_table, comedies, play_lines


def word_tokens(spark: SparkSession, tables_dir: str, min_len: int = 1,
                lowercase: bool = False) -> DataFrame:
    """One row per word occurrence in the play texts."""
    return text.explode_words(play_lines(spark, tables_dir), "line", min_len, lowercase)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent case-sensitive words, ranked."""
    return text.top_words(play_lines(spark, tables_dir))


def word_count_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequency within each play file."""
    return text.word_count_per_file(play_lines(spark, tables_dir), "play_file")


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased long word: plays that use it and total occurrences."""
    return text.word_document_frequency(play_lines(spark, tables_dir), "play_file")


def text_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, non-blank lines and words per play file."""
    return text.text_line_count(play_lines(spark, tables_dir), "play_file")


def play_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a search index of the plays; returns it: per word and play, the lines that hold it and its weight."""
    path = new_folder(spark, "search-index")
    search.write_search_index(search.search_index(play_lines(spark, tables_dir), "play_file"), path)
    return spark.read.parquet(path)


def play_speeches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speech of the plays: who speaks, in which scene, and what is said."""
    return plays.speeches(play_lines(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words of the plays, and how much more often they meet than by chance."""
    return text.word_collocations(play_lines(spark, tables_dir))


def catalog_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the catalog table holds more or less often than the play files; none after a complete load."""
    return text.copy_differences(play_lines(spark, tables_dir), comedies(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct case-sensitive words."""
    return approx.approx_distinct_words(play_lines(spark, tables_dir))


def catalog_word_count(spark: SparkSession, table: str = "comedies", col: str = "line_data") -> DataFrame:
    """Word frequency over one string column of a catalog table; NULL rows add nothing."""
    return text.word_count(catalog_table(spark, table), col)


def table_line_count(spark: SparkSession, table: str = "comedies", col: str = "line_data") -> DataFrame:
    """Non-NULL values of one column of a catalog table, looked up by name."""
    return text.line_count(catalog_table(spark, table), col)
