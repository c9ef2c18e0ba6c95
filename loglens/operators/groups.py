"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.scratch import saved


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of ``links`` (two columns of one type); linked nodes share a root.

    Each round draws a random order of the nodes and merges every node into the
    first of itself and its neighbours. Links inside a merged node vanish, so
    what is left shrinks by a constant factor whatever the shape of the graph:
    a chain of millions or a hub with a third of all links. The merges are then
    followed back, last round first. Links with a null end are ignored.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = saved(links.where(first != second).select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct(), "links")
    loops = links.where(first == second).select(first.alias("node")).distinct()
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        def drawn(end: str):
            return F.struct(F.xxhash64(F.lit(len(rounds)), end).alias("draw"), F.col(end).alias("node"))

        ends = edges.select(F.col("a").alias("node"), drawn("b").alias("other")).union(edges.select("b", drawn("a")))
        merges = saved(ends.groupBy("node").agg(F.min("other").alias("other"))
                       .select("node", F.least(drawn("node"), "other")["node"].alias("root")), "merges")
        rounds.append(merges)
        moved = edges.join(merges.toDF("a", "to_a"), "a").join(merges.toDF("b", "to_b"), "b").where("to_a != to_b")
        edges = saved(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    found = None
    for merges in reversed(rounds):
        if found is not None:
            later = found.toDF("root", "final")
            merges = merges.join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
        found = merges
    alone = loops if found is None else loops.join(found, "node", "left_anti")
    alone = alone.select("node", F.col("node").alias("root"))
    return alone if found is None else found.union(alone)
