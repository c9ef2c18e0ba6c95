"""Benchmark passages in training documents, found with a positional inverted index.

The index holds one posting (term, document, position) for each document word
that some benchmark item uses; no phrase can match at any other word. A
phrase search starts from the two terms of a window that are rarest in the
documents and intersects their lists, shifted by their offsets. What is left is
intersected with the lists of all the item's terms. Everything is DataFrame
operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import saved

#: Runs of ASCII characters that are neither lower-case letters nor digits part the words.
_BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"
#: The term of the posting after a document's last word.
END = -1


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; null gives an empty array."""
    text = F.coalesce(text, F.lit(""))
    lower = (F.when(F.length(text) == F.octet_length(text), F.lower(text))
             .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``doc_id, pos, term`` of ``docs`` (``doc_id, text``) for the ``word, term`` rows of ``vocabulary``.

    Each document also has a posting of ``END`` at the position after its last word.
    """
    spots = docs.select("doc_id", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit("")))).alias("pos", "word"))
    return spots.join(vocabulary, "word").select("doc_id", "pos", "term")


def phrase_matches(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Where items occur: ``doc_id, item, first, last`` for each longest run of words that both share.

    ``items`` has ``item, at, term, n``: the term at each position of an item of
    ``n`` words. Runs shorter than ``window`` words, or than the whole item if
    that is shorter, are left out.
    """
    counts = saved(index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n_docs_words")), "term-counts")
    rated = items.join(counts, "term", "left").withColumn(
        "rated", F.struct(F.coalesce("n_docs_words", F.lit(0)).alias("count"), "at", "term"))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    rarest = (rated.withColumn("rare", F.slice(F.sort_array(F.collect_list("rated").over(ahead)), 1, 2))
              .where((F.col("at") == 0) | (F.col("at") + window <= F.col("n")))
              .select("item", F.col("rare")[0].alias("r1"), F.element_at("rare", -1).alias("r2"))
              .where("r1.count > 0")
              .select("item", F.col("r1.at").alias("at1"), F.col("r1.term").alias("term1"),
                      F.col("r2.at").alias("at2"), F.col("r2.term").alias("term2")).distinct())
    rarest = saved(rarest, "rare-terms")

    first = index.join(rarest, F.col("term") == F.col("term1")).select(
        "doc_id", "item", (F.col("pos") - F.col("at1")).alias("start"), "at2", "term2")
    second = index.join(rarest.select("term2").distinct(), F.col("term") == F.col("term2"), "left_semi")
    starts = saved(
        first.withColumn("pos", F.col("start") + F.col("at2")).withColumnRenamed("term2", "term")
        .join(second, ["doc_id", "pos", "term"], "left_semi").select("doc_id", "item", "start").distinct(), "starts")

    there = index.join(starts.select("doc_id").distinct(), "doc_id", "left_semi")
    same = (starts.join(items, "item").withColumn("pos", F.col("start") + F.col("at"))
            .join(there, ["doc_id", "pos", "term"], "left_semi"))
    along = Window.partitionBy("doc_id", "item", "start").orderBy("at")
    return (same.withColumn("run", F.col("at") - F.row_number().over(along))
            .groupBy("doc_id", "item", "start", "run", "n")
            .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
            .where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), "n"))
            .select("doc_id", "item", "first", "last"))


def proximity_matches(index: DataFrame, term_a: int, term_b: int, within: int) -> DataFrame:
    """``doc_id, pos_a, pos_b`` where two terms stand at most ``within`` words apart, in either order.

    Postings meet in blocks of ``within`` positions, so a long document is never compared with itself whole.
    """
    block = F.floor(F.col("pos") / within)
    a = index.where(F.col("term") == term_a).select("doc_id", F.col("pos").alias("pos_a"), F.explode(
        F.array(block - 1, block, block + 1)).alias("block"))
    b = index.where(F.col("term") == term_b).select("doc_id", F.col("pos").alias("pos_b"), block.alias("block"))
    return a.join(b, ["doc_id", "block"]).where(
        (F.abs(F.col("pos_a") - F.col("pos_b")) <= within) & (F.col("pos_a") != F.col("pos_b"))).select("doc_id", "pos_a", "pos_b")


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every document id.

    A word is hit if it lies in ``window`` consecutive words that an item has
    too; an item of fewer words must occur whole. ``item_ids`` lists the items
    found, sorted as strings. Null and wordless texts hit nothing. Rows that
    share an id count as one document, items that share an id as one item, and
    items without an id are left out.
    """
    named_items = (items.where(F.col(item_id).isNotNull())
                   .select(F.col(item_id).cast("string").alias("item_id"), words(F.col(item_text)).alias("words")).distinct()
                   .withColumn("item", F.monotonically_increasing_id()))  # before the words are exploded: one number an item
    spots = saved(named_items.select("item", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")), "item-words")
    vocabulary = saved(spots.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term"))
                       .union(docs.sparkSession.createDataFrame([("", END)], "word string, term long")), "vocabulary")
    index = saved(build_index(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), vocabulary), "postings")
    found = saved(phrase_matches(index, spots.join(vocabulary, "word").select("item", "at", "term", "n"), window), "matches")

    hit = (found.select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
           .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = (found.select("doc_id", "item").distinct().join(spots.select("item", "item_id").distinct(), "item")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (index.where(F.col("term") == END).groupBy("doc_id").agg(F.max("pos").cast("long").alias("n_words"))
            .join(hit.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated() -> Column:
    """At least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
