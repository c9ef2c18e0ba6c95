"""A document collection that corrected deliveries replace, one log file at a time.

Documents lie in ``documents/version=V/log_file=F``. A small table for each
version names the version that holds each log file. A correction writes only the
log files it changes and appears at once, when its version is published.
Readers of the version before are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.scratch import saved
from loglens.sinks.documents import KEYED_DOCUMENT_SCHEMA
from loglens.sources.hadoop import create_file, list_folder

KEY = ["log_file", "line_no"]
FIELDS = ["ip", "reqTime", "reqMethod", "reqURI"]


def _newest(spark: SparkSession, path: str) -> int:
    return max(map(int, list_folder(spark, f"{path}/published")), default=0)


def _places(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``log_file, version``: where each log file of a published version lies."""
    if not version:
        return spark.createDataFrame([], "log_file string, version int")
    return spark.read.schema("log_file string, version int").parquet(f"{path}/places/{version}")


def read_corrected(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the collection at ``path``, keyed by ``log_file, line_no``; none before the first delivery."""
    path = path.rstrip("/")
    version = _newest(spark, path)
    if not version:
        return spark.createDataFrame([], KEYED_DOCUMENT_SCHEMA)
    stored = spark.read.schema(f"{KEYED_DOCUMENT_SCHEMA}, version int").parquet(f"{path}/documents")
    return stored.join(_places(spark, path, version), ["log_file", "version"]).select(*KEY, *FIELDS)


def merge_delivery(docs: DataFrame, path: str) -> DataFrame:
    """Make the collection at ``path`` hold exactly the keyed ``docs``; returns what happened to each key.

    The report has the key, ``change`` (``inserted``, ``updated``, ``deleted`` or
    ``unchanged``) and the fields as stored afterwards, null if deleted. Merging
    the same delivery again writes nothing. Of two merges at the same time only
    one is published; the other one fails.
    """
    spark, path = docs.sparkSession, path.rstrip("/")
    version = _newest(spark, path)
    old, new = (df.select(*KEY, F.struct(*FIELDS).alias(name)) for df, name in ((read_corrected(spark, path), "old"), (docs, "new")))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(F.col("old") == F.col("new"), "unchanged").otherwise("updated"))
    report = saved(old.join(new, KEY, "full_outer").select(*KEY, change.alias("change"), "new.*"), "changes")
    touched = saved(report.where("change != 'unchanged'").select("log_file").distinct(), "changed-files")
    if touched.isEmpty():
        return report
    rewritten = report.where("change != 'deleted'").join(touched, "log_file", "left_semi").drop("change")
    target = f"{path}/documents/version={version + 1}"
    rewritten.hint("rebalance", F.col("log_file")).write.partitionBy("log_file").parquet(target)
    places = rewritten.select("log_file", F.lit(version + 1).alias("version")).distinct()
    kept = _places(spark, path, version).join(touched, "log_file", "left_anti")
    kept.union(places).write.parquet(f"{path}/places/{version + 1}")
    create_file(spark, f"{path}/published/{version + 1}")
    return report
