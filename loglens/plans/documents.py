"""Document loads from the raw access-log table in ``tables_dir``.

Each job appends to a fresh file collection under the shared checkpoint root
and returns the collection read back, which is what one run added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.scratch import new_folder
from loglens.sinks.documents import load_log_documents, load_log_documents_by_month, read_collection, read_collections
from loglens.sources.tables import LOG_LINE_KEY, access_log


def load_access_log_documents(spark: SparkSession, tables_dir: str, fmt: str = "json") -> DataFrame:
    """Append one document per distinct line with seven fields to ``ACCESS_LOG``."""
    target = new_folder(spark, "collections")
    load_log_documents(access_log(spark, tables_dir), target, "ACCESS_LOG", fmt=fmt,
                       line_key=LOG_LINE_KEY)
    return read_collection(spark, target, "ACCESS_LOG", fmt=fmt)


def load_monthly_log_documents(spark: SparkSession, tables_dir: str, fmt: str = "json") -> DataFrame:
    """Route documents to ``LOG_01`` .. ``LOG_12`` by logged month.

    Returns ``collection`` and the four document fields of every document.
    """
    target = new_folder(spark, "collections")
    load_log_documents_by_month(access_log(spark, tables_dir), target, fmt=fmt, line_key=LOG_LINE_KEY)
    return read_collections(spark, target, fmt=fmt)
