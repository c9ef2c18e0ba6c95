"""Helpers shared by the training-data operators: saved tables, text batches, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.scratch import saved


def small_batches(df: DataFrame, rows: int = 500, size: int = 32 << 20) -> None:
    """Hand Python workers at most ``rows`` rows, or about ``size`` bytes, at once in this session.

    Spark's default of 10,000 suits narrow rows. With whole texts it takes
    hundreds of MB in each worker, and as much again in the executor.
    """
    conf = df.sparkSession.conf
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        name = f"spark.sql.execution.arrow.{name}"
        if not conf.get(name).isdigit() or not 0 < int(conf.get(name)) <= most:
            conf.set(name, most)


def in_fold(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to ``fold`` of ``folds``, by the CRC of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of each text in a batch; null reads as empty."""
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


def pieces(text: bytes, is_space: np.ndarray, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in blocks of about ``size`` bytes that never cut a word."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and not is_space[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTE_CODES.copy()
_FOLDED[65:91] = _BYTE_CODES[97:123]  # A-Z hash like a-z
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        steps = np.empty((2, max(n, 1 << 16)), np.uint64)
        steps[0], steps[1], steps[:, 0] = _MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64), 1
        _powers = tuple(np.cumprod(steps, 1, dtype=np.uint64))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes, is_space: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; A-Z count as a-z.

    A word is a run of bytes that ``is_space`` (256 booleans) leaves out. Its
    hash is a polynomial over its bytes, read off running sums.
    """
    out = []
    for block in pieces(text, is_space):
        b = np.frombuffer(block, np.uint8)
        if not len(b):
            continue
        gap = np.concatenate([[True], is_space[b], [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _power_tables(len(b))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_FOLDED[b] * up[:len(b)], dtype=np.uint64)])
        out.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
