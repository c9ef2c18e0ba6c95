"""Cross-entropy difference of documents under two n-gram language models.

A background model is counted over all documents, a target model over those of
the wanted kind. A document's score is its mean loss a word under the target
model minus that under the background model, so low scores look like the target.

Both models keep the full count of every word and word pair. No machine holds
all of them: documents are packed into blocks, and each block sends its counts
to the tasks that sum one range of n-gram hashes each. These send the totals
back to the blocks that asked, in the order asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import WHITE_SPACE, mix, saved, small_batches, text_bytes, word_hashes

BLOCK_BYTES = 16 << 20  # of text in a block
RANGE_BYTES = 8 << 20   # of text for each range of hashes
PAIR_WEIGHT = 0.6       # of the pair model; the rest goes to the word model
PRIOR = 20.0            # draws from the model fallen back on, added to the pair counts after each word
UNSEEN = 0.1            # added to each word's count
TARGET_WEIGHT = 0.5     # of the target's own word frequencies; the rest goes to the background's


def grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words after a start mark (0), and of each word with the one before it."""
    w = np.concatenate([np.zeros(1, np.uint64), word_hashes(text, WHITE_SPACE)])
    return w, mix(w[:-1] * np.uint64(0xD6E8FEB86659FD93) + w[1:])


def _count(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)


def _pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of 64-bit numbers, compressed by byte position."""
    planes = np.stack([c.astype(np.uint64) for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, columns: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, columns * n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, n).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (with columns ``text`` and ``target``) as rows of many documents, with their sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = [], 0, TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for batch in held:
                    out.write_batch(batch)
            words = np.zeros(2, np.int64)
            for batch in held:
                for t, is_target in zip(text_bytes(batch, "text"), batch.column("target").to_pylist()):
                    gap = np.concatenate([[True], WHITE_SPACE[np.frombuffer(t, np.uint8)]])
                    words += np.count_nonzero(gap[:-1] & ~gap[1:]) * np.array([1, is_target])
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "size": pa.array([size], pa.int64()), "n": words[:1], "n_target": words[1:],
                                               "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield packed()
                held, size, block = [], 0, block + 1
        if held:
            yield packed()

    return docs.mapInArrow(run, "block long, size long, n long, n_target long, docs binary")


def _documents(packed: pa.Scalar) -> tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]], list[bool]]:
    docs = pa.ipc.open_stream(packed.as_buffer()).read_all()
    return docs, [grams(t) for batch in docs.to_batches() for t in text_bytes(batch, "text")], docs["target"].to_pylist()


def _totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """``block, part, size, counts``: for each block and range of hashes, the totals over all blocks of the block's n-grams."""
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("docs")):
                _, found, wanted = _documents(packed)
                gram, n = _count([g for f in found for g in f])
                gram_target, some = _count([g for f, is_target in zip(found, wanted) if is_target for g in f])
                n_target = np.zeros_like(n)
                n_target[np.searchsorted(gram, gram_target)] = some
                cuts = [0, *np.searchsorted(gram, bounds), len(gram)]
                for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if a < b:
                        steps = np.diff(gram[a:b], prepend=np.uint64(0))
                        yield pa.RecordBatch.from_pydict({
                            "block": pa.array([block.as_py()], pa.int64()), "part": pa.array([part], pa.int64()), "size": pa.array([b - a], pa.int64()),
                            "counts": pa.array([_pack(steps, n[a:b], n_target[a:b])], pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_pylist()
        asked = [_unpack(c, 3, n) for c, n in zip(group["counts"].to_pylist(), sizes)]
        _, at = np.unique(np.concatenate([np.cumsum(a[0], dtype=np.uint64) for a in asked]), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([a[k] for a in asked]))[at] for k in (1, 2)]
        cuts = np.cumsum(sizes)[:-1]
        answers = [_pack(n, n_target) for n, n_target in zip(*(np.split(s, cuts) for s in sums))]
        return group.set_column(group.column_names.index("counts"), "counts", pa.array(answers, pa.binary()))

    schema = "block long, part long, size long, counts binary"
    return blocks.select("block", "docs").mapInArrow(ask, schema).groupBy("part").applyInArrow(add_up, schema)


def _own(gram: np.ndarray) -> np.ndarray:
    """How often each of a text's n-grams occurs in the text."""
    _, at, n = np.unique(gram, return_inverse=True, return_counts=True)
    return n[at]


def losses(words: np.ndarray, pairs: np.ndarray, size: np.ndarray) -> tuple[float, float]:
    """Mean negative log-probability of a text's words, in nats, under the target and the background model.

    ``words`` and ``pairs`` hold the counts of each n-gram of the text over all
    documents (first row) and over the target's (second row), ``size`` the
    number of words of both. The target model falls back on the background
    model. So where the target is too small to tell, the two agree.
    """
    before, (word, word_target) = words[:, :-1], words[:, 1:]
    alone = (word + UNSEEN) / (max(1, size[0]) * (1 + UNSEEN))  # there are at most as many different words as words
    after = (pairs[0] + PRIOR * alone) / (before[0] + PRIOR)
    background = PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone
    if size[1] > 0:
        alone = TARGET_WEIGHT * word_target / size[1] + (1 - TARGET_WEIGHT) * alone
    after = (pairs[1] + PRIOR * after) / (before[1] + PRIOR)
    target = PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone
    return float(-np.log(target).mean()), float(-np.log(background).mean())


def score(docs: DataFrame, target: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, target_loss, background_loss, difference`` in place of ``text`` and ``target``.

    ``target`` names a boolean column that marks the documents of the wanted
    kind; null counts as false. No text is scored with its own words in a model.
    Null texts and texts without words have no losses (null) and 0 words.
    """
    small_batches(docs)
    added = {"n_words": pa.int64(), "target_loss": pa.float64(), "background_loss": pa.float64(), "difference": pa.float64()}
    kept = [c for c in docs.columns if c not in (text, target, *added)]
    columns = [F.col(f"`{c}`").alias(f"kept_{k}") for k, c in enumerate(kept)]
    blocks = saved(_blocks(docs.select(*columns, F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{target}`"), F.lit(False)).alias("target"))), "text-blocks")
    size, *n_words = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("size", "n", "n_target"))).first()
    n_words = np.array(n_words)

    def run(block: pa.Table, totals: pa.Table) -> pa.Table:
        held, found, wanted = _documents(block["docs"][0])
        totals = totals.sort_by("part")
        counts = np.concatenate([_unpack(c, 2, n) for c, n in zip(totals["counts"].to_pylist(), totals["size"].to_pylist())], 1).astype(np.float64)
        gram, _ = _count([g for f in found for g in f])
        rows = []
        for f, is_target in zip(found, wanted):
            counted, n = np.array([1, is_target]), len(f[1])
            others = (counts[:, np.searchsorted(gram, g)] - counted[:, None] * _own(g) for g in f)
            a, b = losses(*others, n_words - counted * n) if n else (None, None)
            rows.append((n, a, b, a - b if n else None))
        return pa.table([*(held[f"kept_{k}"] for k in range(len(kept))), *(pa.array(v, kind) for v, kind in zip(zip(*rows), added.values()))], [*kept, *added])

    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(0).cast("long").alias("n_words"), *(F.lit(None).cast("double").alias(c) for c in list(added)[1:])).schema
    totals = _totals(blocks, size // RANGE_BYTES + 1)
    return blocks.select("block", "docs").groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)
