"""Estimates, sampling and heavy hitters over access logs and texts.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed-size register array merged across tasks.
Quantiles use ``percentile_approx``, whose mergeable summaries keep the rank
error below ``1 / accuracy``. Heavy hitters are found on exact, partially
aggregated counts: the per-key counts are computed once and checkpointed to
the cluster's shared checkpoint folder, and the "share of all lines"
threshold is one sum over that table, so the raw lines are scanned and
de-duplicated only once. Only that single number reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators._lines import distinct_lines, project_lines
from loglens.operators.text import explode_words
from loglens.scratch import shared_root

Key = Sequence[str] | None


def approx_distinct_clients_per_month(df: DataFrame, col: str = "line", lg_k: int = 16) -> DataFrame:
    """Estimated distinct client fields per logged month: ``month, clients_estimate``.

    Copies cannot change a distinct count, so no de-duplication shuffle runs.
    """
    lines = df.select(C.month_of(col).alias("month"), C.client_field(col).alias("ip"))
    # Lines without a month form one group, dropped afterwards, so the month is parsed once a line.
    return (lines.groupBy("month").agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k)).cast("double").alias("clients_estimate"), F.count("month").alias("n"))
            .where(F.col("n") > 0).drop("n"))


def approx_distinct_words(df: DataFrame, col: str = "line", lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct case-sensitive words: one row ``words_estimate``.

    With ``lg_k=16`` each task keeps 65,536 registers whatever the vocabulary,
    and the estimate's standard error is about 0.4%.
    """
    words = explode_words(df, col)
    return words.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)), F.lit(0)).cast("double").alias("words_estimate"))


def approx_top_clients(df: DataFrame, col: str = "line", line_key: Key = None,
                       share: float = 0.01) -> DataFrame:
    """Client fields with at least ``share`` of all distinct lines: ``ip, cnt_estimate``.

    The counts are exact (partial aggregation makes them as cheap as a
    sketch here), so every client at or above the threshold appears and none
    below it does.
    """
    ips = project_lines(df, line_key, {"ip": C.client_field(col)})
    counts = _checkpointed(ips.groupBy("ip").agg(F.count(F.lit(1)).alias("cnt")))
    total = _total(counts, "cnt")
    return (counts.where((F.col("ip") != "") & (F.col("cnt") >= F.lit(share * total)))
            .select("ip", F.col("cnt").cast("double").alias("cnt_estimate")))


def _total(df: DataFrame, col: str) -> int:
    """Sum of ``col`` over a materialised table: one small aggregation job
    whose single value becomes a literal of the plans that use it."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def approx_response_size_quantiles(df: DataFrame, col: str = "line", line_key: Key = None,
                                   accuracy: int = 1000) -> DataFrame:
    """Per logged month: sized lines and approximate p50, p90 and p99 of the size.

    ``accuracy=1000`` bounds the rank error by 0.1% of the month's lines. Each
    task's partial summary stays around a thousand entries per month, which
    matters because every month's summaries are merged by one task.
    """
    lines = project_lines(df, line_key, {"month": C.month_of(col), "size": C.response_size(col)})
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("month").agg(F.count("size").alias("sized"), q.alias("q"))
    agg = agg.where(F.col("month").isNotNull() & (F.col("sized") > 0))
    return agg.select("month", "sized",
                      *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def sample_lines(df: DataFrame, fraction: float = 0.01, seed: int = 0,
                 line_key: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """Keep each distinct line with probability ``fraction``, repeatably.

    The decision is a hash of the seed and the line's identity, so it does
    not depend on partitioning, task retries or the number of copies, and the
    copies of a kept line are collapsed afterwards (on the small sample only).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in line_key])
    u = (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53)))
    return distinct_lines(df.where(u < F.lit(fraction)), line_key)


PREFIX_LENGTHS = (32, 24, 16, 8)


def _prefix_text(net: Column, length: int) -> Column:
    full = F.shiftleft(net, 32 - length)
    return F.format_string("%d.%d.%d.%d/%d", F.shiftright(full, 24) % 256, F.shiftright(full, 16) % 256,
                           F.shiftright(full, 8) % 256, full % 256, F.lit(length))


def client_subnet_heavy_hitters(df: DataFrame, col: str = "line", line_key: Key = None,
                                share: float = 0.01) -> DataFrame:
    """Hierarchical heavy hitters of IPv4 client fields.

    Levels are prefix lengths 32, 24, 16 and 8. A prefix's residual is its
    line count minus the lines under prefixes already chosen at longer
    lengths; it is chosen when the residual is at least ``share`` of all IPv4
    lines. Per-address counts are computed once; each shorter level then
    aggregates the level below it, one chain of ever smaller shuffles. Chosen
    prefixes ride up the chain as a list: residuals are disjoint parts of the
    total, so at most ``1 / share`` prefixes are chosen in all, which bounds
    every list.
    """
    lines = project_lines(df, line_key, {"o": C.ipv4_octets(C.client_field(col))},
                          where=F.col("o").isNotNull())
    addr = F.col("o")
    as_int = ((addr[0].cast("bigint") * 16777216) + (addr[1] * 65536) + (addr[2] * 256) + addr[3])
    per_address = _checkpointed(lines.groupBy(as_int.alias("net")).agg(F.count(F.lit(1)).alias("r")))
    threshold = F.lit(share * _total(per_address, "r"))
    found = "array<struct<prefix:string,prefix_len:int,residual:bigint>>"
    level = per_address.select("net", "r", F.lit(None).cast(found).alias("found"))
    for length, shorter in zip(PREFIX_LENGTHS, PREFIX_LENGTHS[1:]):
        chosen = F.col("r") >= threshold
        this = F.when(chosen, F.struct(_prefix_text(F.col("net"), length).alias("prefix"),
                                       F.lit(length).alias("prefix_len"), F.col("r").alias("residual")))
        level = level.groupBy(F.shiftright("net", length - shorter).alias("net")).agg(
            F.coalesce(F.sum(F.when(~chosen, F.col("r"))), F.lit(0)).cast("bigint").alias("r"),
            F.concat(F.flatten(F.collect_list(F.coalesce("found", F.array().cast(found)))),
                     F.collect_list(this)).alias("found"),
        )
    last = PREFIX_LENGTHS[-1]
    top = F.when(F.col("r") >= threshold, F.array(F.struct(
        _prefix_text(F.col("net"), last).alias("prefix"), F.lit(last).alias("prefix_len"),
        F.col("r").alias("residual")))).otherwise(F.array().cast(found))
    out = level.select(F.explode(F.concat("found", top)).alias("h"))
    return out.select(F.col("h.prefix").alias("prefix"), F.col("h.prefix_len").cast("int").alias("prefix_len"),
                      F.col("h.residual").cast("bigint").alias("residual"))
