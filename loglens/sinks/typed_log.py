"""A typed access-log table and the quarantine of the lines that do not parse.

Each line is parsed once, and one write feeds both tables: they are the two
partitions of one folder, so every line is in exactly one of them and both
appear together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators._lines import project_lines
from loglens.scratch import small_partitions

ENTRY_SCHEMA = ("client string, auth_user string, request_time timestamp, method string, target string, protocol string, "
                "status int, bytes bigint, referrer string, user_agent string")
_KEY = "log_file string, line_no bigint"


def write_typed_log(lines: DataFrame, path: str, col: str = "line",
                    line_key: Sequence[str] = ("log_file", "line_no")) -> None:
    """Write every distinct line to the typed table or, unchanged, to the quarantine under ``path`` (must not exist)."""
    parsed = project_lines(lines, line_key, {"entry": C.log_entry(col), "line": F.col(col)}, keep_key=True)
    outcome = F.when(F.col("entry").isNull(), "quarantine").otherwise("typed")
    with small_partitions(lines.sparkSession):
        (parsed.select(*line_key, "entry.*", F.when(F.col("entry").isNull(), F.col("line")).alias("line"), outcome.alias("outcome"))
         .write.partitionBy("outcome").parquet(path))


def _read(spark: SparkSession, path: str, columns: str, outcome: str) -> DataFrame:
    found = spark.read.schema(f"{_KEY}, {columns}, outcome string").parquet(path)
    return found.where(F.col("outcome") == outcome).drop("outcome")


def read_typed_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows that :func:`write_typed_log` wrote."""
    return _read(spark, path, ENTRY_SCHEMA, "typed")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines that did not parse: ``log_file, line_no, line``."""
    return _read(spark, path, "line string", "quarantine")
