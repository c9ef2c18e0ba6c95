"""Gap-free row numbers in a global order, without sorting a table in one task.

Rows are range-partitioned by their order, numbered inside each partition, and
moved on by the number of rows in the partitions before. A group of any size,
or a table with one group, is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.scratch import saved


def number_rows(df: DataFrame, order: Sequence[str], within: Sequence[str] = (),
                position: str = "position", total: str | None = None, drop_copies: bool = False) -> DataFrame:
    """``df`` with ``position``, each row's place from 1 in ``order`` among the rows equal in ``within``.

    Nulls come first, strings are compared by their UTF-8 bytes, and nulls in
    ``within`` form a group. ``order`` should tell any two different rows apart;
    rows that it ties get neighbouring numbers in no fixed order. With ``total``
    a column of that name holds the group's number of rows. With ``drop_copies``
    rows that are equal in every column count once; their order brings them
    together, so that takes no shuffle of its own. ``df`` is read
    twice (range partitioning samples it first), so store it if it is costly.
    """
    keys = [F.col(f"`{c}`") for c in (*within, *order)]
    columns = [F.col(f"`{c}`") for c in df.columns]
    # The high 31 bits of the id name the partition, the low 33 the row in it.
    ranges = df.repartitionByRange(*keys)
    placed = saved((ranges.distinct() if drop_copies else ranges).sortWithinPartitions(*keys)
                   .select(*columns, F.monotonically_increasing_id().alias("_row")), "numbered")
    part = F.shiftright("_row", 33)
    groups = [F.col(f"`{c}`").alias(f"_group{i}") for i, c in enumerate(within)]
    names = [f"_group{i}" for i in range(len(within))]
    runs = (placed.groupBy(*groups, part.alias("_part"))
            .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    everyone = Window.partitionBy(*names)
    earlier = everyone.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group that meet: partitions plus groups at most.
    runs = saved(runs.select(*names, "_part",
                             (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
                             F.sum("_rows").over(everyone).alias("_total")), "runs")
    same = part == F.col("_part")
    for name, column in zip(names, within):
        same &= F.col(name).eqNullSafe(placed[f"`{column}`"])
    added = [(F.col("_row") + F.col("_shift")).alias(position)]
    if total:
        added.append(F.col("_total").alias(total))
    return placed.join(runs, same).select(*(placed[f"`{c}`"] for c in df.columns), *added)
