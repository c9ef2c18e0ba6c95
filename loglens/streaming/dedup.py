"""Exactly-once line streams with compact state.

A re-delivered log row may arrive at any time, so a stream must remember
every line it has seen. Keeping one state entry per line grows with the whole
log. Instead, positions in a file are nearly contiguous. This operator keeps,
per file and block of ``2**block_bits`` positions, the seen line numbers as
sorted disjoint intervals, usually one or a few per block. Blocks also split
a very large file across many state keys and tasks.

Each micro-batch groups the rows by (file, block). Spark's state store keeps
the intervals, and the check and merge are vectorised with NumPy inside the
task, one Arrow batch at a time. Only rows whose position is new are passed
on, once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "starts array<bigint>, ends array<bigint>"


def covered(starts: np.ndarray, ends: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which ``positions`` lie inside the sorted disjoint intervals [starts, ends]."""
    if len(starts) == 0:
        return np.zeros(len(positions), dtype=bool)
    i = np.searchsorted(starts, positions, side="right") - 1
    inside = i >= 0
    return inside & (positions <= ends[np.maximum(i, 0)])


def merge(starts: np.ndarray, ends: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add ``positions`` to the intervals, joining touching and overlapping ones."""
    if len(positions) == 0:
        return starts, ends
    p = np.unique(positions)
    cut = np.flatnonzero(np.diff(p) > 1)
    s = np.concatenate([starts, p[:1], p[cut + 1]])
    e = np.concatenate([ends, p[cut], p[-1:]])
    order = np.argsort(s, kind="stable")
    s, e = s[order], e[order]
    reach = np.maximum.accumulate(e)
    first = np.flatnonzero(np.concatenate([[True], s[1:] > reach[:-1] + 1]))
    return s[first], np.maximum.reduceat(e, first)


def _new_rows(pos_col: str, columns: list[str]):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            starts, ends = state.get
            starts = np.asarray(starts, dtype=np.int64)
            ends = np.asarray(ends, dtype=np.int64)
        else:
            starts = ends = np.empty(0, dtype=np.int64)
        # Chunk by chunk: a group holding millions of copies of one line never
        # has to fit in memory at once.
        for rows in batches:
            rows = rows.drop_duplicates(pos_col)
            fresh = rows[~covered(starts, ends, rows[pos_col].to_numpy(dtype=np.int64))]
            starts, ends = merge(starts, ends, fresh[pos_col].to_numpy(dtype=np.int64))
            if len(fresh):
                yield fresh[columns]
        state.update((starts.tolist(), ends.tolist()))
    return step


def drop_seen_positions(stream: DataFrame, file_col: str = "log_file", pos_col: str = "line_no",
                        block_bits: int = 20) -> DataFrame:
    """Pass on each (file, position) of a stream once, however late a copy arrives.

    Rows with equal file and position must be copies. The output has the
    input's columns; all other columns ride along with the first copy.
    """
    columns = stream.columns
    keyed = stream.withColumn("_block", F.shiftright(F.col(pos_col), block_bits))
    return keyed.groupBy(file_col, "_block").applyInPandasWithState(
        _new_rows(pos_col, columns), stream.schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
