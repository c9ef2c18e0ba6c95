"""Near-duplicate embeddings by quantised tile products.

Vectors are compared in square tiles. A tile gets int8 codes only and
multiplies them exactly. Each vector's own rounding error bounds how far such a
product can be off, so most pairs are settled by it. Where a pair may lie on
either side of the threshold, its tile asks for the two full vectors, and a
second pass computes just these pairs in double precision. A tile returns link
counts and one link a vector to a neighbour in its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import saved
from loglens.llm.components import connected_components

TILE_ROWS = 8192
_STRIP = 512
_SLACK = 1e-5  # more than single-precision scaling can lose


def usable(vector: str) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    v = F.col(vector).cast("array<double>")
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` at length 1; a power of two first keeps squares of extreme values finite."""
    x = np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the length of what rounding lost."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``size, codes, scale, lost`` to rows with a vector ``v``."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            x = part.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            codes, scale, lost = quantise(unit_vectors(x))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.full(len(x), size, np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(lost)],
                [*part.schema.names, "size", "codes", "scale", "lost"])


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of linked rows in place; ``root`` names each row's smallest group member."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of int8 codes: single precision holds any sum of 1,024 of them."""
    total = left[:, :1024].astype(np.float32) @ right[:1024]
    for k in range(1024, len(right), 1024):
        total = total.astype(np.float64) + left[:, k:k + 1024].astype(np.float32) @ right[k:k + 1024]
    return total


def close_pairs(codes: np.ndarray, scale: np.ndarray, lost: np.ndarray, split: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows ``i < j`` that may reach the threshold, and whether they certainly do.

    Compares the first ``split`` rows with the others, or all rows with each
    other if ``split`` is their number. A pair's answer doesn't depend on which
    other rows are there.
    """
    other = np.arange(0 if split == len(codes) else split, len(codes))
    right = np.ascontiguousarray(codes[other].T, np.float32)
    for start in range(0, split, _STRIP):
        rows = np.arange(start, min(split, start + _STRIP))
        near = _products(codes[rows], right) * scale[rows, None].astype(np.float32) * scale[other].astype(np.float32)
        # |u.v - u'.v'| <= |u - u'| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|
        off = (lost[rows, None] + (1 + lost[rows, None]) * lost[other] + _SLACK).astype(np.float32)
        i, j = np.nonzero(near >= threshold - off)
        certain = near[i, j] >= threshold + off[i, j]
        i, j = rows[i], other[j]
        once = i < j
        yield i[once], j[once], certain[once]


def tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """``node, links, hub, unsure`` for the rows of a tile that have links or unsure pairs.

    ``links`` counts linked vectors and ``hub`` is the first row of the group
    within the tile. Without full vectors (column ``v``) unsure pairs are left
    out and their rows marked; with them, only those pairs are settled.
    """
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    ids, first = tile["node"].to_numpy(), tile["block"].to_numpy() == low
    order = np.lexsort((ids, ~first))
    tile, ids, split = tile.take(pa.array(order)), ids[order], int(first.sum())
    if split == len(ids) and low != high:
        split = 0  # the other block has no vectors of this length
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(len(ids), -1)
    scale, lost, copies = (tile[c].to_numpy() for c in ("scale", "lost", "copies"))
    full = "v" in tile.column_names
    if full:
        unit = unit_vectors(tile["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))
    links, root, unsure = np.zeros(len(ids), np.int64), np.arange(len(ids)), np.zeros(len(ids), bool)
    for i, j, keep in close_pairs(codes, scale, lost, split, threshold):
        if full:
            i, j = i[~keep], j[~keep]
            keep = np.concatenate([np.einsum("ij,ij->i", unit[i[k:k + 100_000]], unit[j[k:k + 100_000]]) >= threshold
                                   for k in range(0, max(1, len(i)), 100_000)])
        else:
            unsure[i[~keep]] = unsure[j[~keep]] = True
        i, j = i[keep], j[keep]
        links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
        unite(root, i, j)
    told = (links > 0) | unsure
    return pa.table({"node": ids[told], "links": links[told], "hub": ids[root][told], "unsure": unsure[told]})


def near_duplicate_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``df``.

    Rows are linked if their vectors' cosine is at least ``threshold``.
    ``component_id`` is the smallest id reachable over links. A vector that is
    null, all zero, or holds a null or non-finite component links with nothing,
    and so do vectors of different lengths. Equal vectors are compared once.
    """
    rows = df.select(F.col(vec_id).alias("vec_id"), F.when(usable(vector), F.col(vector)).alias("v"))
    distinct = rows.where(F.col("v").isNotNull()).groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    extra = F.lit(0).alias("size"), F.lit(b"").alias("codes"), F.lit(0.0).alias("scale"), F.lit(0.0).alias("lost")
    classes = saved(distinct.mapInArrow(_with_codes, distinct.select("*", *extra).schema), "vectors")
    blocks = max(1, -(-classes.count() // TILE_ROWS))
    placed = classes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
    tiles = (placed.drop("v").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        found = tile_links(tile, threshold)
        for name, value in zip(("size", "low", "high"), key):
            found = found.append_column(name, pa.array([value.as_py()] * len(found), value.type))
        return found

    def across(tiles: DataFrame, label: str) -> DataFrame:
        return saved(tiles.groupBy("size", "low", "high").applyInArrow(
            compare, "node long, links long, hub long, unsure boolean, size int, low long, high long"), label)

    settled = across(tiles, "vector-links")
    unsure = settled.where("unsure").select("node", "low", "high").join(placed, "node")
    found = settled.union(across(unsure, "vector-checks")).where("links > 0")
    groups = connected_components(found.select("node", "hub"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.select("v", "node", "copies").join(totals, "node", "left").join(groups, "node", "left")
    return rows.join(known, "v", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
