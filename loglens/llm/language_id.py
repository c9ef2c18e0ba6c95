"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier for each bit says
from a text's byte trigrams whether that bit is set. Decoding sums a loss over
the bits for each codeword, and the language with the least loss wins. A
near tie marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, text_bytes

BUCKETS = 1 << 16
#: Neighbouring trigrams overlap; dividing their summed evidence by this makes it about independent.
OVERLAP = 4.0
#: Evidence for a bit, in nats, beyond which more text adds nothing.
MOST_EVIDENCE = 30.0

# Letters count in lower case; every other ASCII byte counts as a space.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_LETTER = regex.compile(r"\p{L}")


def trigram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's byte trigrams, a block of the text at a time; runs of spaces are left out."""
    padded = b" " + text + b" "
    for start in range(0, len(padded) - 2, 1 << 20):
        b = _FOLD[np.frombuffer(padded[start:start + (1 << 20) + 2], np.uint8)]
        gram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        gram = gram[(gram & 0xFFFF) != 0x2020]
        yield (gram * np.uint32(2654435761)) >> np.uint32(16)


def codewords(languages: int) -> np.ndarray:
    """A 0/1 row for each language: of many random codes, the one whose closest rows differ in most bits."""
    rng = np.random.default_rng(7)
    length = 8 * int(np.ceil(np.log2(max(1, languages))))

    def least_distance(code):
        apart = (code[:, None] != code[None]).sum(-1)
        return apart[np.triu_indices(languages, 1)].min(initial=length)

    codes = (rng.integers(0, 2, (languages, 4 * length), np.int8) for _ in range(200))
    # A bit that all languages share tells nothing.
    return max((c[:, c.any(0) & ~c.all(0)][:, :length] for c in codes), key=least_distance)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray     # languages x bits, -1 or 1
    weights: np.ndarray  # trigram buckets x bits: evidence that the bit is set

    def losses(self, text: bytes) -> np.ndarray:
        """The loss of each language's codeword for a text."""
        evidence = sum(self.weights[g].sum(0, dtype=np.float64) for g in trigram_buckets(text)) / OVERLAP
        evidence = np.clip(evidence, -MOST_EVIDENCE, MOST_EVIDENCE)
        return np.logaddexp(0, -self.code * evidence).sum(1)


def train(df: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a language. Each task sends one count for each trigram bucket and language."""
    small_batches(df)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(text_bytes(batch, "text"), batch.column("lang").to_pylist()):
                total = seen.setdefault(name, np.zeros(BUCKETS, np.int64))
                for g in trigram_buckets(t):
                    total += np.bincount(g, minlength=BUCKETS)
        for name, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": pa.array(used, pa.int32()), "n": total[used]})

    rows = (df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] = rows["n"]
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    set_, unset = ((c.T @ share) / c.sum(0)[:, None] for c in (code, 1 - code))
    return LanguageModel(languages, 2.0 * code - 1, np.log(set_ / unset).T.astype(np.float32).copy())


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text, one without any letter, and every text under a model that
    learned no language give ``und`` with score 0. A text is ambiguous if the
    best language is less than three times as likely as the next.
    """
    small_batches(df)
    shared = df.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
    kept = [c for c in df.columns if c not in added]
    out = df.select(*(F.col(f"`{c}`") for c in kept), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                    F.lit(False).alias("ambiguous")).schema
    for field in out.fields:
        field.nullable = True

    def judge(t: bytes, m: LanguageModel) -> tuple[str, float, bool]:
        if not m.languages or not _LETTER.search(t.decode()):
            return "und", 0.0, False
        losses = m.losses(t)
        likely = np.exp((losses.min() - losses) / max(1, m.code.shape[1] / 2))
        best, score = int(likely.argmax()), float(1 / likely.sum())
        return m.languages[best], score, bool(np.sort(likely)[-2:-1].sum() > 1 / 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(judge(t, shared.value) for t in text_bytes(batch, text)))) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(v, kind) for v, kind in zip(found, added.values()))],
                [*kept, *added])

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, out)


def known_language(lang_pred: str = "lang_pred", ambiguous: str = "ambiguous") -> Column:
    """Keep rule for a corpus: the text has letters and one clearly likeliest language."""
    return (F.col(lang_pred) != "und") & ~F.col(ambiguous)
