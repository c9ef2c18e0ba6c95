"""Readers for the Parquet tables that hold raw logs and texts.

Tables are named by the folder that holds them, so one call site can point at
any copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that name one line of the raw access-log table. Rows equal on these
# are re-deliveries of the same line and carry the same text.
LOG_LINE_KEY = ("log_file", "line_no")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw access-log rows: ``log_file, line_no, line``; copies included."""
    return spark.read.parquet(table_path(tables_dir, "access_log"))


def play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play text lines: ``play_file, line_no, line``."""
    return spark.read.parquet(table_path(tables_dir, "play_lines"))


def seq_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SequenceFile contents: ``seq_file, compression, byte_offset, line``."""
    return spark.read.parquet(table_path(tables_dir, "seq_records"))


def comedies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-column table of play lines: ``line_data``."""
    return spark.read.parquet(table_path(tables_dir, "comedies"))


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table looked up by name in the session catalog (Hive or in-memory)."""
    return spark.table(name)
