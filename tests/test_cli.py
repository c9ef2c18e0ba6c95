import json
import os

import pytest

from loglens.cli import run
from loglens.sinks.documents import read_collection, read_collections
from tests.fixtures import LOG_LINES


@pytest.fixture()
def log_folder(tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "access_log").write_text("\n".join(LOG_LINES) + "\n", encoding="utf-8")
    return str(folder)


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_count_jobs(spark, log_folder, tmp_path):
    run(["status-count", log_folder, str(tmp_path / "s404"), "404"], spark)
    assert _lines(tmp_path / "s404") == ["404\t1"]
    run(["ip-count", log_folder, str(tmp_path / "ip")], spark)
    assert "host.example.com.05\t1" in _lines(tmp_path / "ip")
    run(["monthly-ip-count", log_folder, str(tmp_path / "m")], spark)
    months = sorted(f for f in os.listdir(tmp_path / "m") if f.startswith("month="))
    assert months == [f"month={m}" for m in (1, 2, 3, 4, 7, 8)]
    with pytest.raises(Exception, match="malformed log line"):
        run(["hourly-ip-count", log_folder, str(tmp_path / "h"), "--on-malformed", "fail"], spark)


def test_image_count_prints_counters(spark, log_folder, capsys):
    run(["image-count", log_folder], spark)
    assert json.loads(capsys.readouterr().out) == {"jpg": 2, "gif": 2, "other": 7}


def test_document_loads(spark, log_folder, tmp_path):
    run(["load-documents", log_folder, str(tmp_path / "docs")], spark)
    assert read_collection(spark, str(tmp_path / "docs"), "ACCESS_LOG").count() == 12
    run(["load-monthly-documents", log_folder, str(tmp_path / "monthly")], spark)
    months = read_collections(spark, str(tmp_path / "monthly")).select("collection").distinct()
    assert sorted(r[0] for r in months.collect()) == [f"LOG_{m:02d}" for m in (1, 2, 3, 4, 7, 8)]


def test_line_count_of_a_catalog_table(spark, capsys):
    rows = [("a b",), ("",), (None,), (" ",)]
    spark.createDataFrame(rows, "line_data string").createOrReplaceTempView("cli_lines")
    run(["line-count", "cli_lines"], spark)
    assert json.loads(capsys.readouterr().out) == {"cnt": 3}
