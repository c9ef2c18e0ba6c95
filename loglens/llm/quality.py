"""Text quality scores from a generalised additive model with pairwise terms.

Each text becomes a row of numeric features. The model adds one table value
for each feature and for a few feature pairs, so a score can be read off its
terms. The tables are learned by cyclic boosting: in turn, each feature gets a
shallow tree on what the others leave unexplained, and the tree's steps are
added to the feature's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import WHITE_SPACE, in_fold, small_batches, text_bytes, word_hashes

FEATURES = (
    "log_bytes", "letters", "capitals", "digits", "spaces", "full_stops", "commas", "other_symbols", "top_symbol",
    "word_bytes", "distinct_words", "top_word", "line_bytes", "repeated_lines", "control_bytes", "symbols_per_word",
)

_CLASS = np.zeros(256, np.int64)  # 0: other symbols
for _k, _codes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9, 10, 13), (46, 33, 63), (44, 59, 58, 39, 45)), 1):
    _CLASS[list(_codes)] = _k
_CLASS[128:] = 1
_CLASS[[*range(9), 11, 12, *range(14, 32), 127]] = 7


def text_features(text: bytes) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; shares are of all bytes, words or lines."""
    n = max(1, len(text))
    by_byte = sum(np.bincount(np.frombuffer(text[i:i + (1 << 20)], np.uint8), minlength=256) for i in range(0, n, 1 << 20))
    lower, upper, digits, spaces, stops, commas, control = (int(by_byte[_CLASS == k].sum()) for k in range(1, 8))
    symbols = by_byte[_CLASS == 0]
    _, seen = np.unique(word_hashes(text, WHITE_SPACE), return_counts=True)
    words = max(1, int(seen.sum()))
    lines = [x for x in text.split(b"\n") if x]
    return [
        np.log1p(len(text)), (lower + upper) / n, upper / max(1, lower + upper), digits / n, spaces / n, stops / words,
        commas / words, symbols.sum() / n, symbols.max() / n, (n - spaces) / words, len(seen) / words ** 0.8,
        seen.max(initial=0) / words, np.log1p(n / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)),
        control / n, symbols.sum() / words,
    ]


@dataclass
class AdditiveModel:
    """Log-odds tables over binned features; ``pairs`` holds tables over two features' coarse bins."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], 1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] // COARSE, bins[:, j] // COARSE]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(x))))


BINS, COARSE = 64, 4
RIDGE = 5.0  # weight that pulls a leaf's value towards 0


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over the bins of one feature: the best cut, then the best cut of each side."""
    g, h = grad.cumsum(), hess.cumsum()
    if depth == 0 or len(grad) < 2:
        return np.full(len(grad), g[-1] / (h[-1] + RIDGE))
    gain = g[:-1] ** 2 / (h[:-1] + RIDGE) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + RIDGE)
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1), _tree(grad[cut:], hess[cut:], depth - 1)])


def _quadrants(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best cut of a pair's grid into four rectangles."""
    g, h = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (grad, hess))

    def parts(a):
        corner = a[1:-1, 1:-1]
        top, left = a[1:-1, -1:], a[-1:, 1:-1]
        return corner, top - corner, left - corner, a[-1, -1] - top - left + corner

    gs, hs = parts(g), parts(h)
    gain = sum(a ** 2 / (b + RIDGE) for a, b in zip(gs, hs))
    r, c = np.unravel_index(gain.argmax(), gain.shape)
    v = [a[r, c] / (b[r, c] + RIDGE) for a, b in zip(gs, hs)]
    values = np.empty_like(grad)
    values[:r + 1, :c + 1], values[:r + 1, c + 1:], values[r + 1:, :c + 1], values[r + 1:, c + 1:] = v
    return float(gain[r, c]), values


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost tables for ``x`` (rows x features) and labels ``y`` of 0 and 1. Without rows every score is 0.5."""
    if not len(y):
        return AdditiveModel([np.empty(0)] * x.shape[1], 0.0, [np.zeros(1)] * x.shape[1])
    edges = [np.unique(np.quantile(x[:, j], np.arange(1, BINS) / BINS)) for j in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges])
    bins = model.bins(x)
    total = model.log_odds(bins)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(bins[:, j], g, BINS), np.bincount(bins[:, j], h, BINS))
            table += step
            total += step[bins[:, j]]

    side = BINS // COARSE
    cells = {(i, j): bins[:, i] // COARSE * side + bins[:, j] // COARSE for i in range(x.shape[1]) for j in range(i)}

    def best(pair):
        g, h = slopes()
        return _quadrants(*(np.bincount(cells[pair], a, side * side).reshape(side, side) for a in (g, h)))

    chosen = sorted(cells, key=lambda pair: -best(pair)[0])[:pairs]
    model.pairs = {pair: np.zeros((side, side)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * best(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _features(texts: list[bytes]) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))


def _first_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``id, label``, the first by a hash of the id.

    Counts by the hash's leading 16 bits tell where to stop reading. So little
    more than the result is sorted, however many rows and tasks there are.
    """
    hashed = F.xxhash64("id")
    lead = F.shiftright(hashed, 48)
    counts = sorted(rows.groupBy(lead.alias("lead")).count().collect())
    enough = next((r.lead for r, seen in zip(counts, accumulate(r["count"] for r in counts)) if seen >= most), None)
    if enough is not None:
        rows = rows.where(lead <= enough)
    return rows.orderBy(hashed, "id", "label").limit(most)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          held_out: tuple[int, int] = (5, 0), most_rows: int = 50_000) -> AdditiveModel:
    """Fit on at most ``most_rows`` labelled documents, the first by a hash of their ids.

    Rows of the fold ``held_out`` (folds, fold) and rows without a label are
    never learned from. A null text counts as empty.
    """
    small_batches(docs)
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~in_fold(doc_id, *held_out))
    chosen = _first_by_hash(known.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")), most_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(text_bytes(batch, "text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
            .select("label", "text").mapInArrow(run, "label double, x array<double>").toArrow())
    x = np.array(rows["x"].to_pylist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["label"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``score``: the chance of label 1, also for null and empty texts."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.scores(_features(text_bytes(batch, text))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "score"])

    columns = [F.col(f"`{c}`") for c in kept]
    return docs.select(columns).mapInArrow(run, docs.select(*columns, F.lit(None).cast("double").alias("score")).schema)


def is_good(score: str = "score") -> Column:
    """Keep rule for a corpus."""
    return F.col(score) >= 0.3
