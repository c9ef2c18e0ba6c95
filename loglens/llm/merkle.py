"""A Merkle tree over a dataset, with a proof for every row, by time-forward processing.

Every node has a label: its height, then its place from the left. An external
priority queue ordered by these labels carries digests forward: a node takes
its children's digests off the queue, hashes them and posts the result under
its parent's label. A second sweep runs the labels backwards and posts to each
child the rest of its proof, from its parent up.

The queue has two tiers. Messages inside a block of 16 ** 3 neighbouring nodes
wait in a heap in the task's memory. Messages between blocks go through Spark's
sorted shuffle, which spills to disk. A tree of any size, or one group that
holds every row, is therefore spread over its blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import small_batches
from loglens.operators.numbering import number_rows
from loglens.scratch import saved

#: Children of a node.
ARITY = 16
#: Levels that one block climbs in a task.
LEVELS = 3
BLOCK = ARITY ** LEVELS
_DIGEST = 64
_PROOF = "array<struct<place:int,others:string>>"


def row_digest(*columns: str) -> Column:
    """Lowercase hex SHA-256 of a row: each value as ``<UTF-8 bytes>:<value>``, or ``-`` for null."""
    parts = []
    for name in columns:
        value = F.col(f"`{name}`").cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to; equal to the true root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(
        F.substr(step["others"], F.lit(1), step["place"] * _DIGEST), node,
        F.substr(step["others"], step["place"] * _DIGEST + 1)), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's neighbours to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["others"]), ""), 256)


def rising(digests: Sequence[str], levels: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level, its leaves first.

    Levels stop after ``levels`` hashes, even where one node is left earlier.
    """
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]
    out = [list(digests)] + [[] for _ in range(levels)]
    heapq.heapify(queue)
    while queue and queue[0][0] < levels:
        height, parent = queue[0][0], queue[0][1] // ARITY
        children = []
        while queue and queue[0][0] == height and queue[0][1] // ARITY == parent:
            children.append(heapq.heappop(queue)[3])
        digest = sha256("".join(children).encode()).hexdigest()
        out[height + 1].append(digest)
        heapq.heappush(queue, (height + 1, parent, 0, digest))
    return out


def falling(levels: list[list[str]], rest: list) -> list[list]:
    """The proof of each leaf of a block, given the proof ``rest`` of the block's top node."""
    queue = [(1 - len(levels), 0, rest)]
    proofs: list[list] = [[] for _ in levels[0]]
    while queue:
        height, parent, rest = heapq.heappop(queue)
        if height == 0:
            proofs[parent] = rest
            continue
        start = parent * ARITY
        run = levels[-height - 1][start:start + ARITY]
        whole = "".join(run)
        for place in range(len(run)):
            others = whole[:place * _DIGEST] + whole[(place + 1) * _DIGEST:]
            heapq.heappush(queue, (height + 1, start + place, [{"place": place, "others": others}, *rest]))
    return proofs


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows ``tree, block, levels, nodes``: up to ``BLOCK`` neighbours, in order, and the levels they still climb."""
    inner = F.struct("place", "digest", *(["row"] if "row" in nodes.columns else []))
    return (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "height")
            .agg(F.array_sort(F.collect_list(inner), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("nodes"))
            .select("tree", "block", F.least("height", F.lit(LEVELS)).alias("levels"),
                    F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), "nodes"))


def _rise(nodes: DataFrame, rounds: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, lowest first, and every tree's root as ``tree, digest``."""
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("digests").to_pylist()
            tops = [rising(d, n)[-1][0] for d, n in zip(lists, batch.column("levels").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("tree", "place", "height")), pa.array(tops, pa.string())],
                                             ["tree", "place", "height", "digest"])

    layers = []
    for _ in range(rounds):
        layers.append(saved(_blocks(nodes), "blocks"))
        nodes = (layers[-1].select("tree", F.col("block").alias("place"), "height", "levels", F.col("nodes.digest").alias("digests"))
                 .mapInArrow(top, "tree string, place bigint, height int, digest string"))
    return layers, nodes.select("tree", "digest")


def _fall(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' roots (``tree, root, rest``) down to the rows of the lowest layer."""
    rests = tops.select("tree", F.lit(0).cast("bigint").alias("block"), "root", "rest")
    for depth, layer in enumerate(reversed(layers)):
        lowest = depth == len(layers) - 1
        inner = F.expr("nodes.row" if lowest else "nodes.place")
        given = layer.join(rests, ["tree", "block"]).select("tree", "root", "rest", "levels", F.col("nodes.digest").alias("digests"), inner.alias("items"))
        item = given.schema["items"].dataType.elementType.simpleString()

        def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            proof_type = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
            for batch in batches:
                for i in range(batch.num_rows):  # one block at a time bounds the memory
                    tree, root, rest, levels, digests = (batch.column(c)[i].as_py() for c in ("tree", "root", "rest", "levels", "digests"))
                    proofs = falling(rising(digests, levels), rest)
                    items = batch.column("items")[i].values
                    for at in range(0, len(proofs), 512):
                        part = proofs[at:at + 512]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([tree] * len(part), pa.string()), items.slice(at, len(part)),
                             pa.array([root] * len(part), pa.string()), pa.array(part, proof_type)], ["tree", "item", "root", "rest"])

        out = given.mapInArrow(hand_down, f"tree string, item {item}, root string, rest {_PROOF}")
        rests = out if lowest else out.select("tree", F.col("item").alias("block"), "root", "rest")
    return rests


def _height(nodes: str) -> Column:
    """Levels from ``nodes`` leaves to one root: 0 for one leaf, 1 for up to 16."""
    bits = F.length(F.bin(F.col(nodes) - 1))
    return F.when(F.col(nodes) <= 1, 0).otherwise(F.ceil(bits / 4)).cast("int")


def _rounds(nodes: DataFrame) -> int:
    most = nodes.agg(F.max("height")).first()[0]
    return max(1, -(-(most or 0) // LEVELS))


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: a tree over each ``group``, and one over their subroots.

    ``leaf`` names a column of hex SHA-256 digests. Leaves of a group stand in
    ascending ``order``, ties by digest; groups stand in the order of their
    UTF-8 bytes. Null comes first in both and counts as a group. While a level
    holds several nodes, every 16 neighbours, and the fewer left at the end,
    become the digest of their digests as hex text. ``proof`` lists, from the
    leaf up, its ``place`` among its run and the ``others`` of the run.

    Repeated rows are leaves of their own. An empty table gives no rows. Any
    further columns stay; ``subroot``, ``root`` and ``proof`` are replaced.
    """
    small_batches(rows, rows=100)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    stored = saved(rows.select(*(F.col(f"`{c}`") for c in kept)), "leaves")
    # "-" sorts before "=", so null trees come before all others, "" included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-"))
    packed = stored.select(tree.alias("tree"), F.col(f"`{order}`").alias("at"), F.col(f"`{leaf}`").alias("digest"),
                           F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    numbered = number_rows(packed, ["at", "digest"], ["tree"], "place", total="size")
    leaves = numbered.select("tree", (F.col("place") - 1).alias("place"), _height("size").alias("height"), "digest", "row")
    layers, subroots = _rise(leaves, _rounds(leaves))

    groups = number_rows(saved(subroots, "subroots"), ["tree"], (), "place", total="size")
    upper = groups.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), _height("size").alias("height"),
                          "digest", F.struct("tree", "digest").alias("row"))
    upper_layers, roots = _rise(upper, _rounds(upper))
    no_rest = F.lit(None).cast(_PROOF)
    top = roots.select("tree", F.col("digest").alias("root"), F.coalesce(no_rest, F.array().cast(_PROOF)).alias("rest"))
    found = saved(_fall(upper_layers, top), "subroots")
    tops = found.select(F.col("item.tree").alias("tree"), F.concat(F.col("item.digest"), F.lit(" "), "root").alias("root"), "rest")
    proved = _fall(layers, tops)
    return proved.select("item.*", F.substring_index("root", " ", 1).alias("subroot"),
                         F.substring_index("root", " ", -1).alias("root"), F.col("rest").alias("proof"))
