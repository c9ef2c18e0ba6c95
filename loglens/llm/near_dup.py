"""Near-duplicate documents by min-max hashing of word shingles.

Every hash function yields two signature values, the smallest and the largest
hash of a document's shingles, so a signature of 256 values costs 128 hash
evaluations a shingle. Documents that agree on a band of eight values are
candidates if their numbers of shingles allow enough overlap. Candidates are
confirmed on their full shingle sets.

A bucket of candidates is never expanded into all its pairs. Each member is
compared with the bucket's hub, a member drawn by hash, first. Where these
links leave a bucket in several components, the members outside its largest one
are compared with all members that they are not yet connected to. Blocks of
sketches meet inside tasks and yield families of similar documents. Blocks of a
family's full shingle sets then yield the remaining links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import WHITE_SPACE, mix, saved, small_batches, text_bytes, word_hashes
from loglens.llm.components import connected_components

PERMUTATIONS = 128
#: Signature values in a band. At a similarity of 0.85, all 32 bands of a pair differ once in 26,000 pairs.
BAND_ROWS = 8
#: Sketches or shingle sets that meet in a task at once, on each side.
BLOCK_BYTES = 1 << 18

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; a shorter text is one shingle, no words give none."""
    w = word_hashes(text, WHITE_SPACE)
    n = min(words, len(w))
    if not n:
        return w
    h = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        h = h * _STEP + w[k:len(w) - n + 1 + k]
    return np.unique(mix(h))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest and largest value of a non-empty shingle set under each permutation."""
    low, high = np.full(PERMUTATIONS, np.iinfo(np.uint64).max), np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(found), 1024):
        values = found[i:i + 1024] * _FACTORS + _SHIFTS
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    return np.stack([low, high], 1).ravel()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; equal keys mean equal bands."""
    bands = values.reshape(-1, BAND_ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * _STEP + bands[:, k])
    return keys.view(np.int64)


def _signed(df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands, sketch``.

    The two set columns name a shingle set; a sketch is a byte of each signature value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in text_bytes(batch, "text")]
            signatures = [signature(s) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                *(pa.array([int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()) for salt in (1, 2)),
                pa.array([band_keys(s) for s in signatures], pa.list_(pa.int64())),
                pa.array([mix(s).astype(np.uint8).tobytes() for s in signatures], pa.binary()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return df.mapInArrow(run, f"doc_id {df.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def least_agreement(percent: int) -> float:
    """The share of its sketch that a linked pair agrees on at least.

    On average it is ``percent``. One pair in a million falls five standard
    deviations below that and is left out.
    """
    share = percent / 100
    return share - 5 * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sketches leave a chance that they are linked."""
    least = least_agreement(percent)
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 2 * PERMUTATIONS) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(1) >= least))

    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, pairs.schema)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets share at least ``percent`` of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.join(wanted, "doc_id", "left_semi")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = lru_cache(64)(shingles)
        for batch in batches:
            linked = []
            for ta, tb in zip(text_bytes(batch, "text_a"), text_bytes(batch, "text_b")):
                sa, sb = kept(ta), kept(tb)
                both_have = len(np.intersect1d(sa, sb, assume_unique=True))
                linked.append(100 * both_have >= percent * (len(sa) + len(sb) - both_have))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, pairs.schema)


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``node, data``: the shingle set of each document, eight bytes a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([shingles(t).tobytes() for t in text_bytes(batch, "text")], pa.binary())], ["node", "data"])

    return docs.mapInArrow(run, f"node {docs.schema['doc_id'].dataType.simpleString()}, data binary")


def _sketches_agree(x: list[bytes], y: list[bytes], percent: int) -> np.ndarray:
    """Which of the sketches ``x`` (rows) and ``y`` (columns) leave a chance of a link."""
    x, y = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, 2 * PERMUTATIONS) for side in (x, y))
    return np.stack([(row == y).mean(1) for row in x]) >= least_agreement(percent)


def _sets_agree(x: list[bytes], y: list[bytes], percent: int) -> np.ndarray:
    """Which of the shingle sets ``x`` (rows) and ``y`` (columns) share at least ``percent`` of their union."""
    sizes, values = zip(*((np.array([len(s) // 8 for s in side]), np.frombuffer(b"".join(side), np.uint64)) for side in (x, y)))
    shared = np.intersect1d(*values)
    common = np.zeros((len(x), len(y)))
    for start in range(0, len(shared), 4096):  # a 0/1 column for each shared shingle, a few thousand at a time
        some = shared[start:start + 4096]
        has = []
        for n, v in zip(sizes, values):
            at = np.minimum(np.searchsorted(some, v), len(some) - 1)
            found = some[at] == v
            has.append(np.zeros((len(n), len(some)), np.float32))
            has[-1][np.repeat(np.arange(len(n)), n)[found], at[found]] = 1
        common += has[0] @ has[1].T
    return 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)


def _spanning(near: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few true cells of ``near`` that connect all the row labels ``x`` and column labels ``y`` which its true cells do."""
    x, y = x.copy(), y.copy()
    for i in np.flatnonzero(near.any(1)):
        columns = np.flatnonzero(near[i] & (y != x[i]))
        joined, first = np.unique(y[columns], return_index=True)
        yield from ((i, j) for j in columns[first])
        x[np.isin(x, joined)] = y[np.isin(y, joined)] = x[i]


def _across_parts(members: DataFrame, data: DataFrame, weight: Column, agree: Callable[[list[bytes], list[bytes], int], np.ndarray], percent: int) -> DataFrame:
    """Pairs ``a, b`` of a bucket's nodes that are in different parts of it and agree.

    ``members`` has ``bucket, node, size, part``, ``data`` has ``node, data``
    with about ``weight`` bytes each. Members outside a bucket's largest part
    meet all members of other parts, a block of them at a time, inside a task.
    Of the pairs that agree, a block returns only as many as connect the same
    nodes. So the rows grow with the members, not with their pairs.
    """
    groups = (members.groupBy("bucket", "part").agg(F.count("*").alias("n"), F.sum(weight).alias("bytes"))
              .groupBy("bucket").agg(F.max(F.struct("n", "part", "bytes")).alias("main"), F.sum("bytes").alias("bytes"), F.count("*").alias("parts"))
              .where("parts > 1"))

    def block(size: Column) -> Column:
        return F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), F.ceil(size / BLOCK_BYTES)))

    # Blocks of the largest part have negative numbers.
    number = F.when(F.col("part") == F.col("main.part"), -1 - block(F.col("main.bytes"))).otherwise(block(F.col("bytes") - F.col("main.bytes")))
    blocks = saved(members.join(groups, "bucket").withColumn("block", number).join(data, "node")
                   .groupBy("bucket", "block").agg(F.collect_list(F.struct("node", "part", "size", "data")).alias("y")), "blocks")
    tiles = (blocks.where("block >= 0").select("bucket", F.col("block").alias("from"), F.col("y").alias("x"))
             .join(blocks, "bucket").where("block < 0 OR block >= from").select("x", "y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = x.values, y.values
                (nodes_x, part_x, size_x), (nodes_y, part_y, size_y) = (
                    [side.field(c).to_numpy(zero_copy_only=False) for c in ("node", "part", "size")] for side in (x, y))
                near = (part_x[:, None] != part_y) & (100 * np.minimum(size_x[:, None], size_y) >= percent * np.maximum(size_x[:, None], size_y))
                rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                if not len(rows):
                    continue
                near = near[np.ix_(rows, columns)] & agree(x.field("data").take(pa.array(rows)).to_pylist(), y.field("data").take(pa.array(columns)).to_pylist(), percent)
                labels = np.unique(np.concatenate([nodes_x[rows], nodes_y[columns]]), return_inverse=True)[1]
                for i, j in _spanning(near, labels[:len(rows)], labels[len(rows):]):
                    found[0].append(nodes_x[rows[i]])
                    found[1].append(nodes_y[columns[j]])
            kind = batch.schema.field("x").type.value_type.field("node").type
            yield pa.RecordBatch.from_arrays([pa.array(side, kind) for side in found], ["a", "b"])

    kind = members.schema["node"].dataType.simpleString()
    return tiles.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``df``.

    Documents are linked if their sets of five-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id reachable
    over links. A null text, or one without words, is linked with nothing.
    Repeated rows count as copies. Rows with a null id are judged by their text
    and never stand for a group.
    """
    small_batches(df)
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = saved(_signed(docs), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = saved(signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("node")), "classes")
    nodes = signed.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
    members = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket")).distinct()
    # Buckets of one group draw up to eight different hubs, so that most of its members meet one they are linked to.
    draw = F.xxhash64("node", F.pmod("bucket", F.lit(8)))
    hubs = (members.groupBy("bucket").agg(F.min(F.struct(draw, "node", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
            .select("bucket", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size")))

    def may_link(a: str, b: str) -> Column:
        """Two sets can only share enough of their union if their sizes are near."""
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    members = saved(members.join(hubs, "bucket"), "buckets")

    near_hub = saved(members.where(F.expr("node != hub") & may_link("size", "hub_size")).select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(), "pairs")
    sketches = nodes.select("doc_id", "sketch")
    links = saved(_confirmed(saved(_likely(near_hub, sketches, percent), "pairs"), docs, percent), "links")
    found = saved(connected_components(links), "components")

    parts = F.coalesce("component", "node").alias("part")
    placed = saved(members.join(found, "node", "left").select("bucket", "node", "size", parts), "placed")
    similar = saved(_across_parts(placed, sketches.toDF("node", "data"), F.lit(2 * PERMUTATIONS), _sketches_agree, percent), "pairs")
    families = saved(connected_components(similar), "families")
    sets = saved(_shingle_sets(docs.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")), "shingle-sets")
    alike = (families.select(F.col("component").alias("bucket"), "node").join(found, "node", "left")
             .join(nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")).distinct(), "node")
             .select("bucket", "node", "size", parts))
    links = links.union(saved(_across_parts(saved(alike, "placed"), sets, 8 * F.col("size"), _sets_agree, percent), "links"))
    found = connected_components(links)

    return (signed.join(classes, same_set, "left").join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
