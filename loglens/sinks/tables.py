"""Storing raw log rows so that later jobs need no de-duplication shuffle.

Every table job drops re-delivered copies by grouping on the line's identity
(file and position) plus the projected key. A table bucketed on that identity
already has every copy of a line in the same bucket. Spark then plans the
de-duplication inside each bucket's task, with no exchange. Only the final,
map-side-reduced exchange on the group key remains. Bucketing on the position
as well as the file keeps a file with a third of all lines spread over every
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loglens.sources.tables import LOG_LINE_KEY


def save_log_table(rows: DataFrame, table: str, buckets: int, path: str | None = None,
                   line_key: Sequence[str] = LOG_LINE_KEY, mode: str = "append") -> None:
    """Append raw log rows to a catalog table bucketed by ``line_key``.

    A bucketed scan reads each bucket (across all its files) in one task, so
    choose ``buckets`` to keep a bucket near 1 GB of Parquet (about 100,000
    for 100 TB, Spark's default maximum). Rows are first hash-partitioned the
    way the buckets are, so each task writes one file into one bucket. New deliveries can be appended later;
    a copy lands in the bucket of its first delivery. ``path`` makes the
    table external (kept where the cluster's storage is).
    """
    writer = (rows.repartition(buckets, *line_key).write.format("parquet").mode(mode)
              .bucketBy(buckets, *line_key))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
