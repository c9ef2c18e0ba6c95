"""Hadoop input and output formats on JVM pair RDDs.

Offsets of text lines and SequenceFiles have no DataFrame source, so these
jobs use Hadoop's formats. The pair RDDs stay in the JVM from file to file
(or to a Dataset), and no record is serialised through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TEXT_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
COMBINE_TEXT_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.CombineTextInputFormat"
COMBINE_SEQUENCE_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.CombineSequenceFileInputFormat"
SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"
SNAPPY_CODEC = "org.apache.hadoop.io.compress.SnappyCodec"


def as_paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def hadoop_conf(spark: SparkSession, settings: dict[str, str]):
    """A copy of the session's Hadoop configuration with ``settings`` applied."""
    jvm = spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    for k, v in settings.items():
        conf.set(k, v)
    return conf


def jclass(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.java.lang.Class.forName(name)


def _file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system (local, HDFS, object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    hpath, fs = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; fails if it exists."""
    hpath, fs = _file_system(spark, path)
    fs.create(hpath, False).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    hpath, fs = _file_system(spark, path)
    fs.delete(hpath, True)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` when ``path`` exists, as Hadoop output jobs do."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def input_pairs(spark: SparkSession, paths: str | Sequence[str], input_format: str,
                max_split_bytes: int | None = None):
    """JVM pair RDD of ``(LongWritable, Text)`` read with ``input_format``;
    sub-folders are read too. ``max_split_bytes`` caps the splits of
    combining formats."""
    escape = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.escapeString
    settings = {
        "mapreduce.input.fileinputformat.inputdir": ",".join(map(escape, as_paths(paths))),
        "mapreduce.input.fileinputformat.input.dir.recursive": "true",
    }
    if max_split_bytes:
        settings["mapreduce.input.fileinputformat.split.maxsize"] = str(max_split_bytes)
    conf = hadoop_conf(spark, settings)
    return spark.sparkContext._jsc.newAPIHadoopRDD(
        conf, jclass(spark, input_format), jclass(spark, LONG_WRITABLE), jclass(spark, TEXT))


def split_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` as a number of bytes (``128m``, ``134217728b``, ...)."""
    text = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower().removesuffix("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def output_settings(compress: bool) -> dict[str, str]:
    """Output keys for no compression, or Snappy block compression."""
    if not compress:
        return {"mapreduce.output.fileoutputformat.compress": "false"}
    return {
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.codec": SNAPPY_CODEC,
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    }


def save_pairs(spark: SparkSession, pairs, dst: str, output_format: str, settings: dict[str, str]) -> None:
    """Write a ``(LongWritable, Text)`` pair RDD with ``output_format``; fails if ``dst`` exists."""
    refuse_existing(spark, dst)
    pairs.saveAsNewAPIHadoopFile(dst, jclass(spark, LONG_WRITABLE), jclass(spark, TEXT),
                                 jclass(spark, output_format), hadoop_conf(spark, settings))


def pairs_to_frame(spark: SparkSession, pairs) -> DataFrame:
    """A DataFrame ``byte_offset, line`` over a JVM pair RDD of (LongWritable, Text).

    Spark's Hadoop converter turns each Writable into a Java value as it is
    read (so reused Writable objects are never kept), and the pairs become a
    Dataset of ``(Long, String)`` without leaving the JVM.
    """
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    conf = jsc.broadcast(jvm.org.apache.spark.util.SerializableConfiguration(jsc.hadoopConfiguration()))
    conv = jvm.org.apache.spark.api.python.WritableToJavaConverter(conf)
    values = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(pairs.rdd(), conv, conv)
    enc = jvm.org.apache.spark.sql.Encoders
    ds = spark._jsparkSession.createDataset(values, enc.tuple(enc.LONG(), enc.STRING()))
    return DataFrame(ds.toDF(), spark).toDF("byte_offset", "line")


def frame_to_pairs(df: DataFrame):
    """JVM pair RDD of (LongWritable, Text) from ``byte_offset bigint, line string`` rows."""
    jvm = df.sparkSession.sparkContext._jvm
    enc = jvm.org.apache.spark.sql.Encoders
    typed = getattr(df._jdf, "as")(enc.tuple(enc.LONG(), enc.STRING()))
    conv = jvm.org.apache.spark.api.python.JavaToWritableConverter()
    writables = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(typed.rdd(), conv, conv)
    return jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(writables.toJavaRDD())
