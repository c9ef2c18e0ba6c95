"""Document collections, text read-back and hand-worked reports. All log lines are made up."""

import uuid
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from loglens.functions import columns as C
from loglens.operators import logs
from loglens.sinks.documents import (DOCUMENT_SCHEMA, MalformedLineError, load_log_documents, load_log_documents_by_month,
                                     read_collection, read_collections, upsert_log_documents)
from loglens.sinks.text import read_kv_text, write_kv_text
from loglens.sources.sequence import sequence_file_to_text, write_sequence_file


def _line(client, day, target, status):
    return f'{client} - - [{day}/Apr/2021:04:20:11 +0000] "GET {target} HTTP/1.1" {status} 5'


LINES = [_line("10.0.0.1", "03", "/a", 404), _line("10.0.0.1", "03", "/a", 404), _line("10.0.0.2", "03", "/b", 404),
         _line("10.0.0.2", "04", "/c", 200), _line("10.0.0.1", "04", "/b", "4040"), "junk"]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([("f", k, v) for k, v in enumerate(LINES)], "log_file string, line_no long, line string")


def test_collection_shows_plain_and_streamed_loads(spark, log, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    log.write.parquet(source)
    load_log_documents(log, target, fmt="parquet")
    upsert_log_documents(spark.readStream.schema(log.schema).parquet(source), target, str(tmp_path / "ck"), fmt="parquet").awaitTermination()
    load_log_documents(log, target, fmt="parquet")
    assert read_collection(spark, target, "ACCESS_LOG", DOCUMENT_SCHEMA, "parquet").count() == 3 * 5


def _contents(spark, target, fmt="json"):
    return Counter(tuple(r) for r in read_collections(spark, target, fmt=fmt).collect())


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_short_line_leaves_nothing_of_its_load(spark, log, tmp_path, fmt):
    target = str(tmp_path / "out")
    with pytest.raises(MalformedLineError, match="^junk"):
        load_log_documents_by_month(log.repartition(3), target, fmt=fmt, on_malformed="fail")
    assert not _contents(spark, target, fmt)
    good = log.where("line != 'junk'")
    load_log_documents_by_month(good, target, fmt=fmt, on_malformed="fail")
    once = _contents(spark, target, fmt)
    assert sum(once.values()) == 5 and {c[0] for c in once} == {"LOG_04"}
    with pytest.raises(MalformedLineError):
        load_log_documents_by_month(log, target, fmt=fmt, on_malformed="fail")
    assert _contents(spark, target, fmt) == once
    load_log_documents_by_month(good, target, fmt=fmt)
    assert _contents(spark, target, fmt) == once + once


def test_unfinished_load_stays_hidden(spark, log, tmp_path):
    target = str(tmp_path / "out")
    load_log_documents_by_month(log, target)
    before = _contents(spark, target)
    # What a load leaves behind when its driver dies before it is published.
    log.selectExpr("'1' as ip", "'LOG_01' as collection").write.partitionBy("collection").json(f"{target}/load=unfinished")
    assert _contents(spark, target) == before


def _database():
    """A sink that writes each collection's documents to files named after it."""
    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.path = f"{options['folder']}/{options['collection']}-{uuid.uuid4().hex}"

        def write(self, iterator):
            with open(f"{self.path}-{TaskContext.get().partitionId()}", "w") as out:
                out.writelines(f"{row.ip} {row.reqURI}\n" for row in iterator)
            return WriterCommitMessage()

    class Database(DataSource):
        @classmethod
        def name(cls):
            return "test_database"

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return Database


def test_short_line_leaves_nothing_in_other_formats(spark, log, tmp_path):
    spark.dataSource.register(_database())
    options = {"folder": str(tmp_path)}
    with pytest.raises(MalformedLineError):
        load_log_documents_by_month(log, None, "test_database", options, on_malformed="fail")
    assert not list(tmp_path.iterdir())
    other = log.withColumn("line", F.when(F.col("line_no") == 0, F.regexp_replace("line", "Apr", "Dec")).otherwise(F.col("line")))
    load_log_documents_by_month(other, None, "test_database", options)
    found = sorted((f.name[:6], line) for f in tmp_path.iterdir() for line in f.read_text().splitlines())
    assert found == [("LOG_04", "10.0.0.1 /a"), ("LOG_04", "10.0.0.1 /b"), ("LOG_04", "10.0.0.2 /b"), ("LOG_04", "10.0.0.2 /c"),
                     ("LOG_12", "10.0.0.1 /a")]


def test_files_follow_the_size_of_a_month(spark, tmp_path):
    lines = spark.range(40000).selectExpr("concat('10.0.0.1 - - [03/', if(id % 100 = 0, 'Jan', 'Apr'), '/2021:04:20:11 +0000] \"GET /', sha2(string(id), 256), ' H\" 200 5') as line")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "300k")
    try:
        load_log_documents_by_month(lines.repartition(40), str(tmp_path))
    finally:
        spark.conf.unset(key)
    files = Counter(p.parent.name for p in tmp_path.glob("load=*/*/part-*"))
    assert files["collection=LOG_01"] <= 2 and 3 <= files["collection=LOG_04"] < 20


def test_text_keys_and_values_with_unusual_line_breaks(spark, tmp_path):
    odd = spark.createDataFrame([("a\rb", 1), ("a\u0085b", 2), ("a b", 3), ("a\tb", 4)], "word string, cnt long")
    write_kv_text(odd, str(tmp_path / "kv"), "word")
    assert sorted(read_kv_text(spark, str(tmp_path / "kv"), "word").collect()) == sorted(odd.collect())
    records = odd.selectExpr("cnt as byte_offset", "word as line")
    write_sequence_file(records, str(tmp_path / "seq"))
    assert sorted(sequence_file_to_text(spark, str(tmp_path / "seq"), str(tmp_path / "text")).collect()) == sorted(records.collect())


def test_hand_worked_reports(log):
    assert [tuple(r) for r in logs.not_found_targets(log).collect()] == [(1, "/a", 2), (2, "/b", 1)]
    got = {str(r.day): tuple(r)[1:] for r in logs.daily_top_client_share(log).collect()}
    assert got == {"2021-04-03": (3, "10.0.0.1", 2, 2 / 3), "2021-04-04": (2, "10.0.0.1", 1, 0.5)}


def test_referrer_host_skips_users_and_takes_bracketed_addresses(spark):
    urls = ["http://[2001:db8::1]/a", "http://user:pw@site.example/a", "https://Site.example:81/?q=a@b", "-"]
    df = spark.createDataFrame([(f'x "GET / H" 200 1 "{u}" "agent"',) for u in urls], "line string")
    assert [r[0] for r in df.select(C.referrer_host("line")).collect()] == ["[2001:db8::1]", "site.example", "site.example", None]
