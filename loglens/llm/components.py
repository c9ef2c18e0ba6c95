"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns); a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Rounds grow
    with the logarithm of the longest chain. Rows with a null end or two equal
    ends are ignored.
    """
    a, b = links.columns[:2]
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = (both.where("component > node").join(least, "node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        edges = saved(larger.join(least, "node")
                      .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("component").alias("node"), "least"))))
                      .select("col.node", F.col("col.least").alias("component")).where("node != component").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum(F.col("component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.union(edges.select(F.col("component").alias("node"), "component").distinct())
        before = now
