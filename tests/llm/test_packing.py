"""Packed sequences against the tokenizer's own ids, and the subset sums against a full search."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from loglens.llm import packing


@pytest.fixture(scope="module")
def vocabulary(spark):
    return packing.read_vocabulary(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_fill_finds_the_least_slack():
    draw = random.Random(3)
    for _ in range(300):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        room = draw.randint(1, 60)
        taken = packing.fill({n: lengths.count(n) for n in lengths}, room)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if sum(c) <= room)
        assert sum(n * k for n, k in taken.items()) == best
        assert all(k <= lengths.count(n) for n, k in taken.items())


def test_every_token_lies_in_one_gap_free_sequence():
    draw = random.Random(4)
    packer = packing.Packer(capacity=64, pool=4)
    docs = {i: np.array([i] * draw.choice([1, 5, 17, 63, 64, 65, 200]), "<u4").tobytes() for i in range(400)}
    pieces = [p for i, ids in docs.items() for p in packer.add(i, ids)] + list(packer.finish())
    parts, ends = defaultdict(dict), defaultdict(int)
    for key, start, ids, tokens, sequence, offset in pieces:
        assert tokens * 4 == len(docs[key]) and offset == ends[sequence]
        ends[sequence] += len(ids) // 4
        parts[key][start] = ids
    assert all(b"".join(parts[i][at] for at in sorted(parts[i])) == ids for i, ids in docs.items())
    partial = [n for n in ends.values() if n != 64]
    assert all(n & (n - 1) == 0 for n in partial) and len(partial) <= 6


def test_words_encode_like_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    # Made-up texts with accents, marks, scripts, spaces and controls that a tokenizer may treat alike or apart.
    parts = ["J̌", "T̈,", "Don't", "isn’t", "É", "é", "́", " ", " ", " ", "\x1c", "\x85", "\n\t", "ΣΑΣ", "İI", "한글", "𝔘", "12a3", "...", ",'s", "<|endoftext|>", "ﬁ", "a" * 300]
    draw = random.Random(5)
    encoder = packing.WordEncoder(vocabulary)
    for _ in range(500):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_odd_rows(spark, vocabulary):
    rows = [(1, None, 9), (2, "", 9), (None, "one two", 9), (3, "same", 9), (3, "same", 9), (4, "word " * 30000, 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int")
    got = packing.pack_texts(docs, vocabulary, end_id=2).collect()
    tokens = defaultdict(int)
    for r in got:
        assert len(r.token_ids) == 4 * r.length
        tokens[r.doc_id] += r.length
    assert tokens == {1: 1, 2: 1, None: 3, 3: 4, 4: 30001}
    assert packing.pack_texts(docs.where("doc_id = 99"), vocabulary, end_id=2).count() == 0
