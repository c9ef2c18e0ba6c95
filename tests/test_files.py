import os

import pytest

from loglens.sinks.text import read_kv_text, write_bucketed_counts, write_kv_text
from loglens.sources import sequence
from loglens.sources.text import read_lines, read_lines_with_offsets

ODD_TEXT = "ab\r\né\n\nc\td\rlast".encode("utf-8")
ODD_LINES = [(0, "ab"), (4, "é"), (7, ""), (8, "c\td"), (12, "last")]


@pytest.fixture()
def odd_folder(tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "one.txt").write_bytes(ODD_TEXT)
    return str(folder)


def test_offsets_count_real_terminators(spark, odd_folder):
    got = sorted(tuple(r) for r in read_lines_with_offsets(spark, odd_folder).collect())
    assert got == ODD_LINES
    assert sorted(r.line for r in read_lines(spark, odd_folder).collect()) == sorted(x for _, x in ODD_LINES)


def _header(folder):
    name = next(f for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    with open(os.path.join(folder, name), "rb") as fh:
        return fh.read(200)


@pytest.mark.parametrize("compress", [False, True])
def test_sequence_round_trip(spark, odd_folder, tmp_path, compress):
    dst = str(tmp_path / "seq")
    sequence.text_to_sequence_file(spark, odd_folder, dst, compress=compress)
    head = _header(dst)
    assert head.startswith(b"SEQ\x06")
    assert b"org.apache.hadoop.io.LongWritable" in head and b"org.apache.hadoop.io.Text" in head
    flags = head[4 + 1 + len("org.apache.hadoop.io.LongWritable") + 1 + len("org.apache.hadoop.io.Text"):][:2]
    if compress:
        assert flags == b"\x01\x01" and b"org.apache.hadoop.io.compress.SnappyCodec" in head
    else:
        assert flags == b"\x00\x00"
    assert sorted(tuple(r) for r in sequence.read_sequence_file(spark, dst).collect()) == ODD_LINES
    text_dst = str(tmp_path / "text-out")
    sequence.sequence_file_to_text(spark, dst, text_dst)
    assert sorted(tuple(r) for r in sequence.read_offset_text(spark, text_dst).collect()) == ODD_LINES
    with pytest.raises(FileExistsError):
        sequence.sequence_file_to_text(spark, dst, text_dst)


def test_sixty_four_bit_keys(spark, tmp_path):
    rows = [(2**33, "far\tout"), (7, "near")]
    df = spark.createDataFrame(rows, "byte_offset bigint, line string").coalesce(1)
    dst = str(tmp_path / "wide")
    sequence.write_sequence_file(df, dst, compress=True)
    assert sorted(tuple(r) for r in sequence.read_sequence_file(spark, dst).collect()) == sorted(rows)


def _part_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    return lines


def test_kv_text_is_in_byte_order_and_refuses_existing(spark, tmp_path):
    df = spark.createDataFrame([("ant", 1), ("Zoo", 2), ("10.0.0.2", 3), ("10.0.0.10", 4), ("é", 5)],
                               "word string, cnt bigint").repartition(3)
    dst = str(tmp_path / "kv")
    write_kv_text(df, dst, "word")
    assert _part_lines(dst) == ["10.0.0.10\t4", "10.0.0.2\t3", "Zoo\t2", "ant\t1", "é\t5"]
    with pytest.raises(FileExistsError):
        write_kv_text(df, dst, "word")
    assert sorted(read_kv_text(spark, dst, "word").collect()) == sorted(df.collect())


def test_bucketed_counts_folders(spark, tmp_path):
    rows = [(m, f"10.0.0.{i}\tx", i) for m in (1, 4) for i in range(30)]
    df = spark.createDataFrame(rows, "month int, ip string, cnt bigint").repartition(5)
    dst = str(tmp_path / "buckets")
    write_bucketed_counts(df, dst, "month")
    assert sorted(f for f in os.listdir(dst) if not f.startswith("_") and not f.startswith(".")) == ["month=1", "month=4"]
    lines = _part_lines(os.path.join(dst, "month=4"))
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys, key=lambda s: s.encode()) and len(keys) == 30
    back = read_kv_text(spark, dst, "ip").select("month", "ip", "cnt")
    assert sorted(back.collect()) == sorted(df.collect())


def test_offsets_when_small_files_are_combined(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    for i in range(20):
        (folder / f"f{i:02d}.log").write_bytes(ODD_TEXT)
    combined = read_lines_with_offsets(spark, str(folder))
    assert combined.rdd.getNumPartitions() < 20
    assert sorted(tuple(r) for r in combined.collect()) == sorted(ODD_LINES * 20)
    per_file = read_lines_with_offsets(spark, str(folder), combine_small_files=False)
    assert sorted(per_file.collect()) == sorted(combined.collect())


def test_small_files_share_sequence_files(spark, tmp_path):
    folder = tmp_path / "many, small"  # a comma separates paths in Hadoop's settings
    folder.mkdir()
    for i in range(20):
        (folder / f"f{i:02d}.log").write_bytes(ODD_TEXT)
    dst = str(tmp_path / "packed")
    sequence.text_to_sequence_file(spark, str(folder), dst)
    assert sum(f.startswith("part-") for f in os.listdir(dst)) < 20
    assert sorted(tuple(r) for r in sequence.read_sequence_file(spark, dst).collect()) == sorted(ODD_LINES * 20)


def test_records_with_line_feeds_are_refused_as_text(spark, tmp_path):
    records = str(tmp_path / "records")
    sequence.write_sequence_file(spark.createDataFrame([(7, "two\nlines")], "byte_offset bigint, line string"), records)
    assert sequence.sequence_file_to_text(spark, records).collect()[0].line == "two\nlines"
    with pytest.raises(Exception, match="line feed .* offset 7"):
        sequence.sequence_file_to_text(spark, records, str(tmp_path / "text"))
