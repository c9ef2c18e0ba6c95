"""Shared step of the log operators: project, filter, drop re-delivered copies.

A raw log table may hold the same line more than once (a re-delivery keeps
its file and position). Operators first compute the few columns they need
from the line, filter, and only then drop copies on the line's identity, so
the de-duplication shuffle carries short keys instead of whole log lines.
When ``line_key`` is None every row is a distinct line (text files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.streaming.dedup import drop_seen_positions


def distinct_lines(df: DataFrame, line_key: Sequence[str] | None) -> DataFrame:
    """Keep one row per ``line_key`` value; rows with equal keys are copies.

    ``df`` must hold the key and only deterministic functions of the line, so
    copies are equal in every column and a plain ``distinct`` removes them.
    That plans as a hash aggregation on all columns with no aggregate buffer,
    where dropping duplicates on the key alone would need ``first`` over
    strings and a sort-based aggregation. On a stream, where a copy may come
    at any time, a (file, position) key uses compact interval state instead
    (``loglens.streaming.dedup``).
    """
    if not line_key:
        return df
    if df.isStreaming and len(line_key) == 2:
        return drop_seen_positions(df, *line_key)
    return df.distinct()


def project_lines(df: DataFrame, line_key: Sequence[str] | None, columns: dict[str, Column],
                  where: Column | None = None, keep_key: bool = False,
                  line_filter: Column | None = None, guard: Column | None = None) -> DataFrame:
    """Derived ``columns`` of each distinct line that passes both filters.

    ``line_filter`` is a condition on the input row and ``where`` one on the
    derived columns, which it refers to by name. ``guard`` is checked on every
    input row first (see ``columns.guard``).

    A filter on derived columns is normally pushed below the projection that
    computes them, so each regex would run once in the filter and again in
    the projection. Here the derived values are packed into a struct by one
    projection and unpacked by ``inline``. A filter on a generator's output
    stays above it, so every expression runs once per line, and the filter
    still drops rows before the de-duplication shuffle.
    """
    key = list(line_key or [])
    if guard is not None:
        df = df.where(guard)
    derived = [c.alias(n) for n, c in columns.items()]
    keep = None
    if line_filter is not None:
        derived.append(line_filter.alias("_keep"))
        keep = F.col("_keep")
    if where is not None:
        keep = where if keep is None else keep & where
    if keep is None:
        out = df.select(*key, *derived)
    else:
        packed = df.select(*key, F.struct(*derived).alias("_derived"))
        out = packed.select(*key, F.inline(F.array("_derived"))).where(keep)
    out = distinct_lines(out.select(*key, *columns.keys()), line_key)
    return out if keep_key else out.select(*columns.keys())
