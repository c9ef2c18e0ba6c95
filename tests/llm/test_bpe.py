"""Encoding against the tiktoken library, and exact round trips. All texts are made up."""

import os
import random
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from loglens.llm import bpe


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def peer(ranks):
    return tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_match_the_peer_and_round_trip(ranks, peer):
    encoder = bpe.TreeEncoder(ranks)
    draw = random.Random(1)
    parts = ["a", "b", "th", "ing", "é", "日本", "!", "0", " ", "\n", "\x1c", " ", "=", "tion", "'s", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(draw.choices(draw.sample(parts, draw.randint(1, 6)), k=draw.randint(0, 300))) for _ in range(500)]
    ids = [encoder.encode(t) for t in texts]
    assert ids == [peer.encode_ordinary(t) for t in texts]
    assert [encoder.decode(i) for i in ids] == [t.encode() for t in texts]


def test_long_pieces_are_joined_from_halves(ranks, peer):
    encoder = bpe.TreeEncoder(ranks)
    for text in ("ab" * 3000, "=" * 999, "é" * 2001, "日本" * 1500, "antidisestablishmentarianism" * 40, "".join(random.Random(2).choices("abcxyz", k=5000))):
        assert encoder.encode(text) == peer.encode_ordinary(text)


def test_hundreds_of_thousands_of_equal_characters(ranks, peer):
    encoder = bpe.TreeEncoder(ranks)
    started = time.monotonic()
    assert encoder.encode("=" * 400_001) == [*peer.encode_ordinary("=" * 64) * 6250, *peer.encode_ordinary("=")]
    assert len(encoder.encode("é=" * 50_000)) == 100_000
    assert time.monotonic() - started < 20


def test_frequent_words_stay_known_among_many_rare_ones(ranks, peer, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 4)
    encoder = bpe.TreeEncoder(ranks)
    encoded, piece = [], encoder.piece
    encoder.piece = lambda data: encoded.append(data) or piece(data)
    draw = random.Random(3)
    for _ in range(50):
        text = " zyxwever " + "".join(draw.choices("abcdefgh", k=12))
        assert encoder.encode(text) == peer.encode_ordinary(text)
    assert encoded.count(b" zyxwever") == 1


def test_table_with_null_empty_and_repeated_rows_and_other_columns(spark, ranks):
    rows = [(1, None, "x"), (2, "", None), (3, "one two", "y"), (3, "one two", "y")]
    df = spark.createDataFrame(rows, "id int, text string, decoded string")
    got = bpe.decode_ids(bpe.encode_texts(df, ranks), ranks).orderBy("id").select("id", F.size("token_ids"), F.col("decoded").cast("string")).collect()
    assert [tuple(r) for r in got] == [(1, 0, ""), (2, 0, ""), (3, 2, "one two"), (3, 2, "one two")]
    assert bpe.encode_texts(df.limit(0), ranks).count() == 0
