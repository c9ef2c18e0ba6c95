"""Loading parsed log lines into document collections.

A sink is a data source format plus options. File formats (``json``,
``parquet``, ``orc``) keep all collections under one ``target`` folder. Each
load writes a folder of its own, ``load=ID/collection=NAME``, and is published
by one small manifest at its end. Readers see published loads only, so a load
shows up in all its collections at once or in none. Other formats, such as the
MongoDB connector, receive the collection name as the ``collection`` option and
ignore ``target``.

Plain loads append, so a rerun appends again, as a bulk insert does. The keyed
load (:func:`merge_log_documents`, :func:`upsert_log_documents`) compares keys
with the stored documents, so no rerun or restart ever adds a line twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import columns as C
from loglens.operators._lines import project_lines
from loglens.operators.logs import access_log_records
from loglens.scratch import new_folder
from loglens.sources.hadoop import create_file, delete_folder, list_folder, path_exists

DOCUMENT_SCHEMA = "ip string, reqTime string, reqMethod string, reqURI string"
KEYED_DOCUMENT_SCHEMA = f"log_file string, line_no bigint, {DOCUMENT_SCHEMA}"
FILE_FORMATS = ("json", "parquet", "orc")
MONTHLY_PREFIX = "LOG_"
#: Log files that a keyed load looks up by name; with more in one batch it reads all stored keys.
NAMED_FILES = 10_000


class MalformedLineError(ValueError):
    """A log line without the fields of a document stopped a strict load."""


def write_collections(docs: DataFrame, target: str | None, fmt: str = "json",
                      options: dict[str, str] | None = None) -> None:
    """Append ``docs`` to the collections that their ``collection`` column names, all or nothing.

    Documents are dealt out by size, so a busy collection gets more files and a
    quiet one a single file, whatever the number of tasks. If a document cannot
    be made, no collection changes. Formats other than files get one append per
    collection once every document lies in the shared work folder; a
    failure of the sink itself during these appends is left to the sink.
    """
    files = fmt in FILE_FORMATS
    load = uuid.uuid4().hex
    staged = f"{target.rstrip('/')}/load={load}" if files else new_folder(docs.sparkSession, "staged-load")
    spread = docs.hint("rebalance", F.col("collection"))
    writer = spread.write.format(fmt if files else "parquet").options(**(options or {} if files else {}))
    try:
        writer.partitionBy("collection").save(staged)
    except PySparkException as error:
        delete_folder(docs.sparkSession, staged)
        if C.MALFORMED in str(error):
            raise MalformedLineError(str(error).partition(C.MALFORMED)[2].partition("\n")[0].strip()) from error
        raise
    if files:
        create_file(docs.sparkSession, f"{target.rstrip('/')}/_published/{load}")
        return
    stored = docs.sparkSession.read.schema(docs.schema).parquet(staged)
    for name in sorted(f.removeprefix("collection=") for f in list_folder(docs.sparkSession, staged) if f.startswith("collection=")):
        part = stored.where(F.col("collection") == name).drop("collection")
        part.write.format(fmt).mode("append").options(**(options or {})).option("collection", name).save()
    delete_folder(docs.sparkSession, staged)


def _keyed_path(target: str, collection: str) -> str:
    return f"{target.rstrip('/')}/keyed/{collection}"


def read_collections(spark: SparkSession, target: str, schema: str = DOCUMENT_SCHEMA, fmt: str = "json") -> DataFrame:
    """``collection`` and the document fields of every document in published plain loads."""
    root = target.rstrip("/")
    loads = [f"{root}/load={name}" for name in sorted(list_folder(spark, f"{root}/_published"))]
    empty = spark.createDataFrame([], f"collection string, {schema}")
    if not loads:
        return empty
    reader = spark.read.format(fmt).schema(f"{schema}, collection string").option("basePath", root)
    return reader.load(loads).select(empty.columns)


def read_collection(spark: SparkSession, target: str, collection: str, schema: str = DOCUMENT_SCHEMA, fmt: str = "json") -> DataFrame:
    """Every document that plain and keyed loads have stored in a file collection."""
    docs = read_collections(spark, target, schema, fmt).where(F.col("collection") == collection).drop("collection")
    keyed = _keyed_path(target, collection)
    if path_exists(spark, keyed):
        docs = docs.unionByName(spark.read.format(fmt).schema(KEYED_DOCUMENT_SCHEMA).load(keyed).select(docs.columns))
    return docs


def load_log_documents(lines: DataFrame, target: str | None, collection: str = "ACCESS_LOG",
                       fmt: str = "json", options: dict[str, str] | None = None,
                       col: str = "line", line_key: Sequence[str] | None = None,
                       on_malformed: str = "drop") -> DataFrame:
    """Parse every line with seven fields into a document and append it to ``collection``.

    All four fields are stored, ``''`` included; identical lines give
    identical documents, all kept. A shorter line is dropped, or stops the load
    with ``on_malformed="fail"``. Returns the documents that were written.
    """
    docs = access_log_records(lines, col, line_key, on_malformed)
    write_collections(docs.withColumn("collection", F.lit(collection)), target, fmt, options)
    return docs


def monthly_documents(lines: DataFrame, col: str = "line", line_key: Sequence[str] | None = None,
                      prefix: str = MONTHLY_PREFIX, on_malformed: str = "drop") -> DataFrame:
    """Documents with the collection of their logged month: ``collection, ip, reqTime,
    reqMethod, reqURI``. Lines without an exact month name are dropped; years merge."""
    rec = C.record_fields(col)
    month = C.month_of(col)
    columns = {"collection": F.when(month.isNotNull(), F.format_string(f"{prefix}%02d", month)), **rec}
    return project_lines(lines, line_key, columns, where=F.col("collection").isNotNull(),
                         line_filter=C.has_record(col), guard=C.guard(C.unreadable_record(col), col, on_malformed))


def load_log_documents_by_month(lines: DataFrame, target: str | None, fmt: str = "json",
                                options: dict[str, str] | None = None,
                                col: str = "line", line_key: Sequence[str] | None = None,
                                prefix: str = MONTHLY_PREFIX, on_malformed: str = "drop") -> DataFrame:
    """Route each document to the collection of its month, ``LOG_01`` to ``LOG_12``.

    A line with fewer than seven fields is dropped. With ``on_malformed="fail"``
    it stops the load with :class:`MalformedLineError`, and none of the load's
    documents stay in any month. Returns the documents with their collection.
    """
    docs = monthly_documents(lines, col, line_key, prefix, on_malformed)
    write_collections(docs, target, fmt, options)
    return docs


def keyed_documents(lines: DataFrame, col: str = "line",
                    line_key: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """One document per distinct line with seven fields, keyed by ``line_key``."""
    return project_lines(lines, line_key, C.record_fields(col), line_filter=C.has_record(col),
                         keep_key=True)


def merge_log_documents(docs: DataFrame, target: str, collection: str = "ACCESS_LOG", fmt: str = "json") -> None:
    """Add the keyed ``docs`` whose ``(log_file, line_no)`` the file collection does not hold yet.

    The collection keeps a folder for each log file, and only the keys of log
    files that ``docs`` names are read. A stored line stays as it is, since a
    line's text never changes. Run one load of a collection at a time.
    """
    path, spark = _keyed_path(target, collection), docs.sparkSession
    if path_exists(spark, path):
        stored = spark.read.format(fmt).schema(KEYED_DOCUMENT_SCHEMA).load(path).select("log_file", "line_no")
        names = [r[0] for r in docs.select("log_file").distinct().limit(NAMED_FILES + 1).collect()]
        if len(names) <= NAMED_FILES:
            stored = stored.where(F.col("log_file").isin(names))
        docs = docs.join(stored, ["log_file", "line_no"], "left_anti")
    docs.hint("rebalance", F.col("log_file")).write.format(fmt).mode("append").partitionBy("log_file").save(path)


def upsert_log_documents(line_stream: DataFrame, target: str, checkpoint: str,
                         collection: str = "ACCESS_LOG", fmt: str = "json",
                         available_now: bool = True, col: str = "line") -> StreamingQuery:
    """Merge one document for each line of a stream of raw log rows into a file collection.

    The checkpoint records which input files were read, so a restart goes on
    where the load stopped. What is stored is decided by the collection itself:
    a replayed batch, a line that comes again or a run with a new checkpoint
    adds nothing twice. No state is kept between batches. With
    ``available_now`` the query processes everything present and stops.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_log_documents(keyed_documents(batch, col), target, collection, fmt)

    w = line_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
