"""Tab-separated text sinks for count tables.

Counts are written as ``key<TAB>count`` lines with no header or quoting (the
CSV writer would quote and escape log text). Sorted output is range-partitioned
on the key, so part files in name order hold the keys in ascending byte order
and no single task sorts everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.hadoop import refuse_existing


def _pair(key: str, value: str):
    return F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")


def write_kv_text(df: DataFrame, path: str, key: str, value: str = "cnt", sort: bool = True) -> None:
    """Write ``key<TAB>value`` lines; ascending by key bytes when ``sort``.

    Fails if ``path`` exists.
    """
    refuse_existing(df.sparkSession, path)
    out = df.orderBy(F.col(key).asc()) if sort else df
    out.select(_pair(key, value)).write.mode("errorifexists").text(path)


def write_bucketed_counts(df: DataFrame, path: str, bucket: str, key: str = "ip",
                          value: str = "cnt") -> None:
    """Write one folder per bucket value (``bucket=N``) of ``key<TAB>value`` lines.

    Within a folder the lines ascend by key bytes across part files in name
    order. Rows are range-partitioned on ``(bucket, key)``, so a busy bucket is
    spread over many tasks; only buckets with rows get a folder. Fails if
    ``path`` exists.
    """
    refuse_existing(df.sparkSession, path)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(bucket), F.col(key))
       .sortWithinPartitions(bucket, key)
       .select(F.col(bucket), _pair(key, value))
       .write.mode("errorifexists").partitionBy(bucket).text(path))


def read_kv_text(spark: SparkSession, path: str, key: str, value: str = "cnt") -> DataFrame:
    """Read ``key<TAB>value`` lines back; the value is the text after the last tab,
    so keys that contain tabs survive. Bucket folders become columns."""
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = [c for c in raw.columns if c != "value"]
    return raw.select(
        *parts,
        F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)\z", 1).alias(key),
        F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)\z", 2).cast("bigint").alias(value),
    )
