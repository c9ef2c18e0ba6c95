"""Ranked top-k reports.

``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge
of at most ``k`` rows per partition, so no task ever sorts the whole input.
The ranks are numbered over those ``k`` rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end it with the key) so ties are stable.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *[c for c in df.columns])


def by_count_then_key(count: str, key: str) -> list[Column]:
    """Count descending, then key ascending in byte order."""
    return [F.col(count).desc(), F.col(key).asc()]
