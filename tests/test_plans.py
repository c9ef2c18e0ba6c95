"""Plan shape: built-in expressions only, filters at the scan, few exchanges."""

import pytest

from loglens.operators import logs, text
from loglens.sources.tables import access_log, play_lines

K = ("log_file", "line_no")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("op", ["ip_count", "status_code_counts", "monthly_ip_count", "hourly_ip_count",
                                "image_request_count", "client_summary", "utc_hourly_request_count",
                                "access_log_records", "subnet_request_count"])
def test_log_operators_stay_in_the_jvm(spark, tables, op):
    plan = _plan(getattr(logs, op)(access_log(spark, tables), line_key=K))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortAggregate" not in plan


def test_count_shuffles_twice_with_copies_once_without(spark, tables):
    log = access_log(spark, tables)
    assert _plan(logs.ip_count(log, line_key=K)).count("Exchange hashpartitioning") == 2
    assert _plan(logs.ip_count(log)).count("Exchange hashpartitioning") == 1
    assert _plan(text.word_count(play_lines(spark, tables))).count("Exchange hashpartitioning") == 1


def test_only_needed_columns_are_read(spark, tables):
    plan = _plan(text.word_count(play_lines(spark, tables)))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_bucketed_log_table_needs_no_dedup_shuffle(spark, tables, tmp_path):
    from loglens.sinks.tables import save_log_table

    raw = access_log(spark, tables)
    save_log_table(raw, "access_log_bucketed", 8, path=str(tmp_path / "bucketed"), mode="overwrite")
    stored = spark.table("access_log_bucketed")
    for op in ("ip_count", "monthly_ip_count", "status_code_counts"):
        fn = getattr(logs, op)
        df = fn(stored, line_key=K)
        assert _plan(df).count("Exchange hashpartitioning") == 1
        assert sorted(df.collect()) == sorted(fn(raw, line_key=K).collect())
    spark.sql("DROP TABLE access_log_bucketed")


def test_appended_copies_still_collapse_in_their_bucket(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from loglens.sinks.tables import save_log_table

    raw = access_log(spark, f"{data_root}/sf0.001")
    first = raw.where(F.col("line_no") % 2 == 0)
    later = raw.where(F.col("line_no") % 2 == 1).unionByName(first.where(F.col("line_no") % 10 == 0))
    path = str(tmp_path / "appended")
    save_log_table(first, "access_log_appended", 4, path=path, mode="overwrite")
    save_log_table(later, "access_log_appended", 4)
    stored = spark.table("access_log_appended")
    df = logs.monthly_ip_count(stored, line_key=K)
    assert _plan(df).count("Exchange hashpartitioning") == 1
    assert sorted(df.collect()) == sorted(logs.monthly_ip_count(raw, line_key=K).collect())
    spark.sql("DROP TABLE access_log_appended")
