"""Byte-level BPE encoding and decoding by tree reduction.

A piece of text is cut in halves, the halves are encoded on their own, and the
two token lists are joined. Only tokens near the seam can change: a window
around it is encoded again and grows until the tokens at both of its edges fit
their outer neighbours. Two neighbours fit if their joint bytes encode to just
these two tokens. A token list whose neighbours all fit is the one encoding of
its bytes, so everything outside the window is final. Decoding joins the
tokens' bytes pair by pair up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate
from operator import add

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, text_bytes

#: How texts are split before encoding with the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LATIN = "".join(map(chr, range(256)))


def latin_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for texts of characters below U+0100, with its Unicode classes written out.

    The standard module matches such short classes about twice as fast.
    """
    out, inside = [], False
    for token in re.findall(r"\\p\{\w+\}|\\.|.", pattern, re.DOTALL):
        if token == r"\S" and not inside:
            token = "[^" + re.escape("".join(regex.findall(r"\s", _LATIN))) + "]"
        elif token == r"\s" or token.startswith(r"\p"):
            members = re.escape("".join(regex.findall(token, _LATIN)))
            token = members if inside else f"[{members}]"
        else:
            inside = token == "[" or inside and token != "]"
        out.append(token)
    return re.compile("".join(out))


CACHED_PIECES = 100_000
#: Longer windows find their next merge with a heap, not by looking through all pairs.
SHORT_WINDOW = 100
_NO_MERGE = 1 << 60


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id a line."""
    rows = spark.read.text(path).where(F.length("value") > 0).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in rows)}


class RecentResults(dict):
    """Results of ``compute`` for the keys used lately; a missing one is computed when it is read.

    At ``size`` keys all become the older ones. Those used again come back, and
    the others go when the next ones grow old. Keys of more than ``longest``
    characters or bytes are never kept.
    """

    def __init__(self, compute: Callable, size: int, longest: int = 64):
        super().__init__()
        self.compute, self.size, self.longest = compute, size, longest
        self.older: dict = {}

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.compute(key)
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class TreeEncoder:
    """Encodes bytes with a merge-rank vocabulary; ``ranks`` holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: b for b, i in ranks.items()}
        self.any_split = regex.compile(pattern).findall
        self.latin_split = latin_pattern(pattern).findall
        self.known = RecentResults(lambda match: array("i", self.piece(match.encode())).tobytes(), CACHED_PIECES)
        self.parts = RecentResults(self.piece, CACHED_PIECES // 2, 8)
        self.pairs = RecentResults(self._pair, CACHED_PIECES * 2)

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any_split(text)
        return self.latin_split(text)

    def merge(self, data: bytes) -> list[int]:
        """Encode a window directly: merge the lowest-ranked pair until none is left."""
        ranks = self.ranks
        if data in ranks:
            return [ranks[data]]
        if len(data) > SHORT_WINDOW:
            return self._merge_long(data)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i:i + 2], _NO_MERGE) for i in range(len(data) - 1)]
        while pairs:
            low = min(pairs)
            if low == _NO_MERGE:
                break
            i = pairs.index(low)
            parts[i] += parts.pop(i + 1)
            pairs.pop(i)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], _NO_MERGE)
        return [ranks[p] for p in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """:meth:`merge` in nearly linear time. A part is known by its first byte's place; ``ends`` says where it ends."""
        ranks, n = self.ranks, len(data)
        ends, starts = list(range(1, n + 1)), list(range(n))  # starts: of the part that ends before a place
        starts = [-1, *starts]
        heap = [(ranks[data[i:i + 2]], i, i + 2) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if middle >= end or starts[middle] != start or ends[middle] != end or starts[end] != middle:
                continue  # one of the two has been merged since
            ends[start], starts[end], starts[middle] = end, start, -1
            if start and (rank := ranks.get(data[starts[start]:end])) is not None:
                heappush(heap, (rank, starts[start], end))
            if end < n and (rank := ranks.get(data[start:ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        out, start = [], 0
        while start < n:
            out.append(ranks[data[start:ends[start]]])
            start = ends[start]
        return out

    def _pair(self, both: tuple[int, int]) -> Sequence[int]:
        """The encoding of two tokens' joint bytes; empty if they stay as they are, and so can be neighbours."""
        found = self.merge(self.tokens[both[0]] + self.tokens[both[1]])
        return () if found == [*both] else found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring byte strings from their own encodings."""
        before, after = 1, 1
        middle = self.pairs[left[-1], right[0]]
        if not middle:
            return left + right
        while True:
            left_ok = before >= len(left) or not self.pairs[left[-before - 1], middle[0]]
            right_ok = after >= len(right) or not self.pairs[middle[-1], right[after]]
            if left_ok and right_ok:
                return left[:max(0, len(left) - before)] + middle + right[after:]
            before, after = before * (1 if left_ok else 2), after * (1 if right_ok else 2)
            middle = self.merge(b"".join(map(self.tokens.__getitem__, left[-before:] + right[:after])))

    def piece(self, data: bytes) -> list[int]:
        """Encode one match of the split pattern.

        The left part's length is a power of two: in long runs of one character
        the tokens then fit at every seam. Words share many of their short parts,
        which are therefore kept.
        """
        if data in self.ranks:
            return [self.ranks[data]]
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.parts[data[:half]], self.parts[data[half:]])

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; each match of the split pattern is encoded separately."""
        return array("i", self.encode_packed(text)).tolist()

    def encode_packed(self, text: str) -> bytes:
        """:meth:`encode` as the bytes of 32-bit numbers, which take less room and join faster."""
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token list: neighbours are joined until one string is left."""
        parts = list(map(self.tokens.__getitem__, ids))
        while len(parts) > 1:
            last = parts[-1:] if len(parts) % 2 else []
            parts = [*map(add, parts[::2], parts[1::2]), *last]
        return parts[0] if parts else b""


_encoders: dict[int, TreeEncoder] = {}


def _encoder(ranks) -> TreeEncoder:
    """One encoder for each broadcast vocabulary and Python worker, so that its caches last."""
    if ranks.value[0] not in _encoders:
        _encoders.clear()
        _encoders[ranks.value[0]] = TreeEncoder(*ranks.value[1:])
    return _encoders[ranks.value[0]]


def _shared(spark, ranks: dict[bytes, int], pattern: str):
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the vocabulary lacks the single bytes {missing[:5]}")
    return spark.sparkContext.broadcast((hash((frozenset(ranks.items()), pattern)), ranks, pattern))


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with an array column ``ids`` instead of ``text``; all other columns stay.

    Null and empty texts give an empty array. Rows are independent, so repeated
    rows and very long texts need nothing special.
    """
    small_batches(df, 200, 16 << 20)
    shared = _shared(df.sparkSession, ranks, pattern)
    kept = [c for c in df.columns if c not in (text, ids)]
    out = df.select(*(F.col(f"`{c}`") for c in kept), F.lit(None).cast("array<int>").alias(ids)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            found = [encoder.encode_packed(t.decode()) for t in text_bytes(batch, text)]
            ends = [0, *accumulate(len(f) // 4 for f in found)]
            tokens = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(found))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, ids])

    return df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`")).mapInArrow(run, out)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``df`` with a binary column ``data``: the bytes its token ids stand for (null: empty)."""
    small_batches(df, 200, 16 << 20)
    shared = _shared(df.sparkSession, ranks, SPLIT_PATTERN)
    kept = [c for c in df.columns if c != data]
    out = df.select(*(F.col(f"`{c}`") for c in kept), F.lit(None).cast("binary").alias(data)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            lists = batch.column(ids)
            found = [encoder.decode(lists[i].values.to_numpy().tolist()) if lists[i].is_valid else b"" for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.binary())], [*kept, data])

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, out)
