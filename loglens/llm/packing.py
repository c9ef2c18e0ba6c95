"""Training sequences of one length from documents of any length, by minimum bin slack.

Each task packs the documents it reads, so no text and no token moves between
tasks, and a hot source or a huge document needs nothing special. Full windows
are cut off long documents; what remains of each document waits in a bounded
pool. Every window takes the longest waiting piece, then the multiset of other
lengths that leaves the least slack, found by a subset-sum over a bitset. A gap
that no multiset closes is filled by cutting one more piece. What is left at a
task's end becomes sequences of powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, text_bytes

CAPACITY = 4096
#: Windows' worth of tokens that wait in a task before windows are closed; more choice, less cutting.
POOL = 64
_ID_BYTES = 4
#: Pieces handed to Spark at once, of up to 16 KB each.
_ROWS = 1000
#: Words whose ids a task remembers.
_WORDS = 1_000_000
#: Longer words (in bytes) are not remembered.
_LONG = 100
#: Marks that end words. An apostrophe is none: with the letters after it, it can be one token.
_MARKS = b'.,;:!?)"'
#: Special tokens start so, and upper-case letters would not spell them.
_SPECIAL = b"<|"
#: The first byte of accents that follow their letter. Some join only a lower-case one.
_ACCENT = b"\xcc"


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best: the largest sum up to ``room``.

    ``counts`` holds the pieces there are of each length. Bit n of ``reach`` says
    whether some pieces sum to n. Equal lengths enter in groups of 1, 2, 4, ...,
    and the bitsets before each group are enough to trace the choice back.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left > 0 and not reach >> room:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= reach << (length * group) & mask
            left, group = left - group, group * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + group
            total -= length * group
    return taken


class Packer:
    """Turns token lists into sequences; yields ``(key, start, ids, tokens, sequence, offset)`` for each piece.

    ``ids`` are bytes of little-endian unsigned 32-bit ids, ``start`` the
    document's ids before the piece, and ``tokens`` the document's length.
    """

    def __init__(self, capacity: int = CAPACITY, pool: int = POOL):
        self.capacity, self.pool = capacity, pool * capacity
        self.waiting: dict[int, list[tuple]] = {}  # pieces by length
        self.tokens = self.sequences = 0

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        """Take a document; give the pieces of the sequences that it completes."""
        tokens, size = len(ids) // _ID_BYTES, self.capacity * _ID_BYTES
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield from self._sequence([(key, at // _ID_BYTES, ids[at:at + size], tokens)])
        if whole < len(ids):
            self._wait((key, whole // _ID_BYTES, ids[whole:], tokens))
        if self.tokens > self.pool:
            while self.tokens > max(self.pool // 2, self.capacity):
                yield from self._window()

    def finish(self) -> Iterator[tuple]:
        """Give the pieces that are left."""
        while self.waiting:
            yield from self._window()

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]) // _ID_BYTES, []).append(piece)
        self.tokens += len(piece[2]) // _ID_BYTES

    def _take(self, length: int) -> tuple:
        found = self.waiting[length]
        piece = found.pop()
        if not found:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _cut(self, length: int) -> tuple:
        """The first ``length`` tokens of the longest waiting piece; the rest waits on."""
        key, start, ids, tokens = self._take(max(self.waiting))
        if len(ids) > length * _ID_BYTES:
            self._wait((key, start + length, ids[length * _ID_BYTES:], tokens))
        return key, start, ids[:length * _ID_BYTES], tokens

    def _window(self) -> Iterator[tuple]:
        chosen = [self._take(max(self.waiting))]
        room = self.capacity - len(chosen[0][2]) // _ID_BYTES
        for length, n in fill({n: len(p) for n, p in self.waiting.items()}, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= length * n
        while room and self.waiting:
            chosen.append(self._cut(min(room, max(self.waiting))))
            room -= len(chosen[-1][2]) // _ID_BYTES
        if not room:
            yield from self._sequence(chosen)
            return
        for piece in chosen:
            self._wait(piece)
        left = self.capacity - room
        while left:  # the last, partly filled window
            part = room = 1 << (left.bit_length() - 1)
            chosen = []
            while room:
                chosen.append(self._cut(min(room, max(self.waiting))))
                room -= len(chosen[-1][2]) // _ID_BYTES
            yield from self._sequence(chosen)
            left -= part

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, tokens in pieces:
            yield key, start, ids, tokens, self.sequences, offset
            offset += len(ids) // _ID_BYTES
        self.sequences += 1


class WordEncoder:
    """Token ids of texts, as bytes; words met before are looked up.

    Made for tokenizers that lower-case texts, drop white space and split words
    where a letter meets a mark: a text's ids are then those of its words, one
    after the other.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > _WORDS:
            self.known.clear()
        if _SPECIAL not in text and _ACCENT not in text:
            text = text.lower()  # A-Z only; the tokenizer lower-cases too
        words = text.split()
        new = [w for w in set(words) if w not in self.known]
        if new:
            self._learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > _LONG:
                del self.known[word]
        return ids

    def _learn(self, words: list[bytes]) -> None:
        """Add words to the known ones. Marks after a letter are tokens of their own, so most new words need no encoding."""
        ends = {}
        for word in words:
            stem = word.rstrip(_MARKS)
            if len(stem) < len(word) and stem[-1:].isalpha():
                ends[word] = stem, word[len(stem):]
        parts = set(words).difference(ends)
        parts.update(part for pair in ends.values() for part in pair if part not in self.known)
        self._encode_words(list(parts))
        for word, (stem, marks) in ends.items():
            self.known[word] = self.known[stem] + self.known[marks]

    def _encode_words(self, words: list[bytes]) -> None:
        """Encode words in one go; a token's place in the joined text tells whose it is."""
        texts = [w.decode(errors="replace") for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        token_starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        ends = np.searchsorted(token_starts, word_starts[1:]) * _ID_BYTES
        ids, start = np.array(found.ids, "<u4").tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker, so that its words outlast a task."""
    if hash(vocabulary) not in _encoders:
        _encoders.clear()
        _encoders[hash(vocabulary)] = WordEncoder(vocabulary)
    return _encoders[hash(vocabulary)]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file, from any file system that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def pack_texts(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY, pool: int = POOL) -> DataFrame:
    """One row for each piece of a document in a training sequence of up to ``capacity`` tokens.

    A document is its text's ids under the tokenizer ``vocabulary`` (see
    :class:`WordEncoder`), then ``end_id``. Returns ``key``, ``start`` (the
    document's tokens before the piece), ``length``, ``token_ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (the piece's place there). Every token lies in one piece. All sequences are
    full, but for a few at the end of each input partition whose lengths are
    powers of two. A null or empty text is ``end_id`` alone. Repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    small_batches(docs)
    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    names = ["key", "start", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, rows = _encoder(shared.value), Packer(capacity, pool), []
        packer.sequences = TaskContext.get().partitionId() << 33  # apart from other tasks', and equal on a retry

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[] for _ in names]
            types = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        key_type = pa.null()
        for batch in batches:
            key_type = batch.schema.field("key").type
            for name, data in zip(batch.column("key").to_pylist(), text_bytes(batch, "text")):
                rows.extend(packer.add(name, encoder.encode(data) + end))
                if len(rows) >= _ROWS:
                    yield table()
        rows.extend(packer.finish())
        if rows:
            yield table()

    kind = source.schema["key"].dataType.simpleString()
    packed = source.mapInArrow(run, f"key {kind}, start long, token_ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.select(F.col("key").alias(key), "start", (F.octet_length("token_ids") / _ID_BYTES).cast("long").alias("length"),
                         "token_ids", "doc_tokens", "sequence_id", "offset")
