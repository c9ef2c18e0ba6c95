"""Chat transcripts: who speaks on each line, and the turns in one canonical form.

Speakers are the hidden states of a Markov model. It sees a line's speaker
marker, if any, its length and whether it asks something, and learns how likely
each is for each speaker from transcripts with known roles. The likeliest
sequence of speakers (Viterbi) is found in blocks of lines: a block becomes a
table of best scores from the speaker before it to its last speaker. Tables
join to tables of larger blocks, and the best path is then read back from the
top down. So one transcript may hold any number of lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import saved

ROLES = ("system", "user", "assistant")
#: Names that open a line, by the role they usually mean.
MARKERS = {"system": "system|instruction|context", "user": "user|human|customer|question|you|q", "assistant": "assistant|ai|bot|agent|answer|model|a"}
_MARKER = r"(?i)^\s*(?:[#>*\[<|]+\s*)?(?:%s)\s*(?:[\]>|*]+\s*:?|:)\s*"
BLOCK_LINES = 1024
SHARE_LINES = 100_000  # handed to a Python worker at once, about
_START = len(ROLES)  # the state before a transcript's first line


def observation(text: Column) -> Column:
    """A line's features as one number below ``OBSERVATIONS``: marker, length class, question."""
    text = F.coalesce(text, F.lit(""))
    marker = F.coalesce(*(F.when(text.rlike(_MARKER % MARKERS[role]), k + 1) for k, role in enumerate(ROLES)), F.lit(0))
    length = F.least(F.lit(7), F.floor(F.log2(F.length(text) / 16 + 1)))
    return ((marker * 8 + length) * 2 + text.contains("?").cast("int")).cast("int")


OBSERVATIONS = 4 * 8 * 2


def without_marker(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _MARKER % "|".join(MARKERS.values()), "")


@dataclass
class SpeakerModel:
    steps: np.ndarray  # log-chance of each role after each role, or at the start (last row)
    seen: np.ndarray   # log-chance of each observation for each role


def numbered(lines: DataFrame, conv_id: str, turn: str, text: str, *more: str) -> DataFrame:
    """``conv, turn, text, at`` and ``more``: every line of every distinct row with its place in its transcript, from 0.

    Rows are in order of turn, those of one turn in order of their text, and
    rows without a turn come last. All machines share in sorting a transcript.
    """
    order = ["conv", F.col("turn").asc_nulls_last(), "text", *more]
    said = (lines.where(F.col(conv_id).isNotNull())
            .select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(text, F.lit("")).alias("text"), *more).distinct())
    said = saved(said.repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("conv", "turn", F.explode(F.split("text", "\r?\n")).alias("text"), *more).withColumn("id", F.monotonically_increasing_id()), "lines")
    said = said.withColumn("part", F.shiftright("id", 33))
    parts = sorted(map(tuple, said.groupBy("part").count().collect()))  # one row for each sorted part
    before = np.cumsum([0, *(n for _, n in parts)]).tolist()
    offsets = said.sparkSession.createDataFrame([(part, n) for (part, _), n in zip(parts, before)], "part long, offset long")
    said = said.join(F.broadcast(offsets), "part").withColumn("at", F.col("offset") + F.col("id").bitwiseAND((1 << 33) - 1))
    first = said.groupBy("conv").agg(F.min("at").alias("first"))
    return said.join(first, "conv").select("conv", "turn", "text", (F.col("at") - F.col("first")).alias("at"), *more)


def train(lines: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> SpeakerModel:
    """Count steps and observations over all lines with a known role."""
    known = numbered(lines.withColumn("role", F.col(role)), conv_id, turn, text, "role").where(F.col("role").isin(*ROLES)).select(
        "conv", "at", "role", observation(F.col("text")).alias("seen"))
    number = {r: k for k, r in enumerate(ROLES)}
    seen, steps = np.ones((len(ROLES), OBSERVATIONS)), np.ones((len(ROLES) + 1, len(ROLES)))
    for r in known.groupBy("role", "seen").count().collect():  # at most roles x observations rows
        seen[number[r["role"]], r["seen"]] += r["count"]
    before = known.select("conv", (F.col("at") + 1).alias("at"), F.col("role").alias("before"))
    for r in known.join(before, ["conv", "at"], "left").groupBy("before", "role").count().collect():
        steps[number.get(r["before"], _START), number[r["role"]]] += r["count"]
    return SpeakerModel(np.log(steps / steps.sum(1, keepdims=True)), np.log(seen / seen.sum(1, keepdims=True)))


def _path(tables: np.ndarray, start: int, end: int | None) -> np.ndarray:
    """The best state after each of a chain of score tables, from state ``start`` to state ``end`` (None: the best)."""
    score, back = tables[0, start], []
    for table in tables[1:]:
        reach = score[:, None] + table[:len(ROLES)]
        back.append(reach.argmax(0))
        score = reach.max(0)
    state = int(score.argmax()) if end is None else end
    path = [state]
    for step in reversed(back):
        path.append(state := int(step[state]))
    return np.array(path[::-1])


def _product(tables: np.ndarray) -> np.ndarray:
    """One table for a chain of tables: the best score from each state before it to each state at its end."""
    total = tables[0]
    for table in tables[1:]:
        total = (total[:, :, None] + table[None, :len(ROLES)]).max(1)
    return total


def _per_block(df: DataFrame, shares: int, work: Callable[[np.ndarray, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the score tables of each ``conv, up`` group in order; a Python worker gets many groups at once."""

    def run(share: pa.Table) -> pa.Table:
        share = share.sort_by([(c, "ascending") for c in ("conv", "up", "at")]).combine_chunks()
        scores = share["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(ROLES) + 1, len(ROLES))
        conv, up = share["conv"].combine_chunks().dictionary_encode().indices.to_numpy(), share["up"].to_numpy()
        cuts = [0, *np.flatnonzero((np.diff(conv) != 0) | (np.diff(up) != 0)) + 1, len(up)]
        return pa.concat_tables(work(scores[a:b], share.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])).combine_chunks()

    return df.groupBy(F.pmod(F.xxhash64("conv", "up"), F.lit(shares)).alias("share")).applyInArrow(run, schema)


def recover_roles(lines: DataFrame, model: SpeakerModel, conv_id: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """``conv_id, turn, role, starts_turn, rendered, line`` for every line of the texts in ``lines``.

    ``role`` is the line's speaker on the likeliest path through its
    transcript. ``rendered`` is the line without its marker, after a
    ``<|role|>`` header where a turn starts: at a transcript's first line, at a
    change of speaker and at a marker. A transcript's lines in order of
    ``line`` are its canonical form. ``turn`` only gives the order: each line of
    a longer text gets its own speaker. Null texts count as empty lines. Equal
    texts of one turn count once, different ones all stay, in order. Texts
    without a turn end the transcript; those without a transcript id are left out.
    """
    kind = lines.schema[conv_id].dataType.simpleString()
    said = saved(numbered(lines, conv_id, turn, text), "numbered-lines")
    shares = said.count() // SHARE_LINES + said.sparkSession.sparkContext.defaultParallelism
    # A line's table: every step to a role, with that role's chance of the line.
    tables = said.sparkSession.createDataFrame(
        [(k, [float(x) for x in (model.steps + model.seen[:, k]).ravel()]) for k in range(OBSERVATIONS)], "seen int, scores array<double>")
    level = (said.withColumn("seen", observation(F.col("text"))).join(F.broadcast(tables), "seen")
             .select("conv", "at", "scores"))
    up = F.floor(F.col("at") / BLOCK_LINES)
    levels = []
    while True:
        levels.append(saved(level.withColumn("up", up), "score-tables"))
        if not levels[-1].agg(F.max("up")).first()[0]:
            break
        level = _per_block(levels[-1], shares, lambda t, g: pa.table({
            "conv": g["conv"][:1], "at": g["up"][:1], "scores": pa.array([_product(t).ravel()], pa.list_(pa.float64()))}),
            f"conv {kind}, at long, scores array<double>")

    def best(t: np.ndarray, g: pa.Table) -> pa.Table:
        bounds = g.column_names
        start = g["start"][0].as_py() if "start" in bounds else _START
        states = _path(t, start, g["end"][0].as_py() if "end" in bounds else None)
        return pa.table({"conv": g["conv"], "up": g["at"], "start": pa.array([start, *states[:-1]], pa.int32()), "end": pa.array(states, pa.int32())})

    schema = f"conv {kind}, up long, start int, end int"
    path = _per_block(levels.pop().withColumn("up", F.lit(0).cast("long")), shares, best, schema)
    while levels:
        path = _per_block(levels.pop().join(path, ["conv", "up"]), shares, best, schema)

    names = F.array(*map(F.lit, ROLES))
    marked = F.col("text").rlike(_MARKER % "|".join(MARKERS.values()))
    return (said.join(path.withColumnRenamed("up", "at"), ["conv", "at"])
            .withColumn("role", F.get(names, F.col("end"))).withColumn("starts_turn", (F.col("start") != F.col("end")) | marked)
            .select(F.col("conv").alias(conv_id), F.col("turn").alias(turn), "role", "starts_turn",
                    F.concat(F.when(F.col("starts_turn"), F.concat(F.lit("<|"), "role", F.lit("|>\n"))).otherwise(""), without_marker(F.col("text"))).alias("rendered"),
                    F.col("at").alias("line")))
