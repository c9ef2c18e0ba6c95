"""Shared work folders for intermediate results.

Jobs that must write before they can return a result (sinks that are read
back, lineage cuts, stream checkpoints) put their files under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own, since
    there every task shares the machine; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="loglens-")
    if not sc.getCheckpointDir():
        # Set on the session after start-up: checkpoint() needs it on the context too.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/loglens/{label}-{uuid.uuid4().hex[:12]}"


#: Partitions that a shuffle of whole lines starts with; adaptive execution merges small ones.
LINE_PARTITIONS = 2000


@contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Shuffle in many small partitions inside this block, so that a task's memory doesn't grow with the table.

    A session's own number of shuffle partitions suits short keys. Whole lines
    need more; a higher number that the session sets stays.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    usual = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(key, str(max(usual, LINE_PARTITIONS)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later joins are planned with the table's true size.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
