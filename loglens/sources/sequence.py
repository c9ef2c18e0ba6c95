"""SequenceFiles of ``(LongWritable offset, Text line)`` records.

The conversions run on Hadoop's input and output formats and stay in the JVM:
no record passes through Python, and the key class written to each file header
is ``LongWritable``, so offsets keep 64 bits. Reading a SequenceFile takes the
codec (none or Snappy) from each file's header. Small inputs share tasks and
output files: both follow the data's size, not the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.hadoop import (COMBINE_SEQUENCE_INPUT_FORMAT, COMBINE_TEXT_INPUT_FORMAT,
                                    SEQUENCE_OUTPUT_FORMAT, as_paths, frame_to_pairs, input_pairs,
                                    output_settings, pairs_to_frame, refuse_existing, save_pairs, split_bytes)


def text_to_sequence_file(spark: SparkSession, src: str | Sequence[str], dst: str,
                          compress: bool = False) -> None:
    """Convert text files to SequenceFiles of ``(byte offset, line)``.

    One output file for each ``spark.sql.files.maxPartitionBytes`` of input, which
    may be many small files or part of a large one. Each file's lines stay in
    order, with offsets in their own file. With ``compress`` the files are
    block-compressed with the Snappy codec, which the header names. Fails if
    ``dst`` exists.
    """
    save_pairs(spark, input_pairs(spark, src, COMBINE_TEXT_INPUT_FORMAT, split_bytes(spark)), dst,
               SEQUENCE_OUTPUT_FORMAT, output_settings(compress))


def text_to_snappy_sequence_file(spark: SparkSession, src: str | Sequence[str], dst: str) -> None:
    """:func:`text_to_sequence_file` with Snappy block compression."""
    text_to_sequence_file(spark, src, dst, compress=True)


def sequence_file_to_text(spark: SparkSession, src: str | Sequence[str], dst: str | None = None) -> DataFrame:
    """Records of SequenceFiles as ``byte_offset, line``, written as text when ``dst`` is given.

    The codec of every input file is read from its header. With ``dst``, each
    record is written as ``offset<TAB>line`` in file order (the job fails if
    ``dst`` exists) and the text is read back, split at its first tab. A record
    that holds a line feed would come back as two lines, so it stops the job.
    """
    records = read_sequence_file(spark, src)
    if dst is None:
        return records
    refuse_existing(spark, dst)
    line = F.concat(F.col("byte_offset").cast("string"), F.lit("\t"), "line")
    refused = F.raise_error(F.concat(F.lit("a record with a line feed cannot become one line of text: offset "), "byte_offset"))
    records.select(F.when(F.contains("line", F.lit("\n")), refused.cast("string")).otherwise(line)).write.text(dst)
    return read_offset_text(spark, dst)


def read_sequence_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Records of ``(LongWritable, Text)`` SequenceFiles: ``byte_offset, line``.

    Small files are packed into splits of up to
    ``spark.sql.files.maxPartitionBytes``; keys are stored in the records, so
    packing changes nothing read.
    """
    return pairs_to_frame(spark, input_pairs(spark, paths, COMBINE_SEQUENCE_INPUT_FORMAT, split_bytes(spark)))


def write_sequence_file(df: DataFrame, dst: str, compress: bool = False) -> None:
    """Write ``(byte_offset bigint, line string)`` rows as one SequenceFile per partition.

    Each partition's rows are written in their current order, with 64-bit
    keys whatever their size. Fails if ``dst`` exists.
    """
    pairs = df.select(F.col("byte_offset").cast("bigint"), F.col("line").cast("string"))
    save_pairs(df.sparkSession, frame_to_pairs(pairs), dst, SEQUENCE_OUTPUT_FORMAT, output_settings(compress))


def read_offset_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``offset<TAB>line`` text back, splitting at the first tab only."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(as_paths(paths))
    return raw.select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("byte_offset"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("line"),
    )
