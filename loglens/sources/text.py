"""Scans of folders of text files.

``read_lines`` uses Spark's text source, which splits on LF, CRLF and CR and
keeps empty lines. ``read_lines_with_offsets`` needs each line's byte offset in
its file, which the DataFrame text source does not expose, so it reads through
Hadoop's ``TextInputFormat``; each split is still read by its own task and
the records stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.hadoop import (COMBINE_TEXT_INPUT_FORMAT, TEXT_INPUT_FORMAT, as_paths, input_pairs,
                                    pairs_to_frame, split_bytes)


def read_lines(spark: SparkSession, paths: str | Sequence[str],
               with_file: bool = False) -> DataFrame:
    """One row per line of every file under ``paths``: ``line``.

    Sub-folders are read too. With ``with_file`` the file's path comes along
    as ``file``, taken from the scan's metadata column.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(as_paths(paths))
    if with_file:
        return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return df.withColumnRenamed("value", "line")


def read_lines_with_offsets(spark: SparkSession, paths: str | Sequence[str],
                            combine_small_files: bool = True) -> DataFrame:
    """One row per line with the number of bytes before it in its own file.

    Returns ``byte_offset bigint, line string``. Offsets restart at 0 in each
    file and count the real terminators (1 byte for LF, 2 for CRLF). Small
    files are packed into splits of up to ``spark.sql.files.maxPartitionBytes``
    (each line still keyed by its offset in its own file), so a folder of
    many small logs does not become one task per file.
    """
    if not combine_small_files:
        return pairs_to_frame(spark, input_pairs(spark, paths, TEXT_INPUT_FORMAT))
    return pairs_to_frame(spark, input_pairs(spark, paths, COMBINE_TEXT_INPUT_FORMAT, split_bytes(spark)))
