"""The log files of all servers merged into one chronological log for each UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.numbering import number_rows
from loglens.scratch import saved, small_partitions
from loglens.sources.hadoop import refuse_existing


def write_daily_log(lines: DataFrame, path: str, col: str = "line") -> DataFrame:
    """Merge raw log rows (``log_file, line_no`` and a line) by instant and write them as text.

    ``path/days`` gets a folder for each UTC day. Its part files, in name order,
    hold the day's lines by instant, log file (byte order) and line number; a
    late line thus moves to its own time. ``path/untimed`` gets the lines
    without a valid time. Copies of a line count once; identical lines at
    different places all stay. Fails if ``path`` exists.

    Returns ``day, position, log_file, line_no, line``, with positions from 1
    without gaps in each day. The order comes from ranges of rows, so no task
    holds a day, and neither input order nor session time zone matters.
    """
    refuse_existing(lines.sparkSession, path)
    columns = ["log_file", "line_no", "line"]
    with small_partitions(lines.sparkSession):
        read = saved(lines.select("log_file", "line_no", F.col(col).alias("line"), C.request_epoch_seconds(col).alias("epoch")), "timed-lines")
        read.where("epoch IS NULL").select(*columns).distinct().select("line").write.option("lineSep", "\n").text(f"{path}/untimed")
        timed = read.where("epoch IS NOT NULL").select(C.utc_date(F.col("epoch")).alias("day"), "epoch", *columns)
        merged = number_rows(timed, ["epoch", "log_file", "line_no"], ["day"], drop_copies=True).select("day", "position", *columns)
        (merged.repartitionByRange("day", "position").sortWithinPartitions("day", "position").select("day", "line")
         .write.partitionBy("day").option("lineSep", "\n").text(f"{path}/days"))
    return merged
