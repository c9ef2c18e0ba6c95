"""The structure of play texts: who says what, and in which scene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def speeches(df: DataFrame, file_col: str = "play_file", position: str = "line_no", col: str = "line",
             bucket_lines: int = 10_000) -> DataFrame:
    """One row per speech: the play, ``speech_no`` from 1, ``scene``, ``speaker``, ``line_cnt`` and ``content``.

    Lines are judged without outer spaces. ``ACT ...`` is a heading, a name in
    capitals with a full stop opens a speech, ``[...`` and ``Exeunt.`` are
    directions, and other text is spoken. A speech ends at the next speaker or
    heading. Spoken lines are kept as written and joined by line feeds; those
    outside a speech are left out.

    The last speaker and heading are carried forward within buckets of a play's
    lines, then from bucket to bucket, so a play of any length is spread out.
    """
    text = F.trim(col)
    kind = (F.when(text.startswith("ACT "), "heading").when(text.rlike(r"^[A-Z][A-Z ]*\.\z"), "speaker")
            .when(text.startswith("[") | (text == "Exeunt."), "direction").when(text == "", "blank").otherwise("spoken"))
    lines = df.select(F.col(file_col).alias("file"), F.col(position).alias("at"), F.col(col).alias("line"), text.alias("text"),
                      kind.alias("kind"), F.floor(F.col(position) / bucket_lines).alias("bucket"))
    speaks, heads = F.col("kind") == "speaker", F.col("kind") == "heading"
    mark = F.struct("at", "kind", "text")
    # The greatest position so far is the latest one.
    running = {"number": F.count_if(speaks), "mark": F.max(F.when(speaks | heads, mark)), "heading": F.max(F.when(heads, mark))}

    so_far = Window.partitionBy("file", "bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = lines.groupBy("file", "bucket").agg(*(c.alias(n) for n, c in running.items()))
    before = buckets.select("file", "bucket", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("number_before"),
                            *(F.max(n).over(earlier).alias(f"{n}_before") for n in ("mark", "heading")))
    placed = lines.select("*", *(c.over(so_far).alias(n) for n, c in running.items())).join(before, ["file", "bucket"])
    spoken = placed.select(
        "file", "at", "line", "kind", (F.col("number") + F.col("number_before")).alias("speech_no"),
        F.coalesce("mark", "mark_before").alias("mark"), F.coalesce("heading", "heading_before")["text"].alias("scene"),
    ).where((F.col("mark.kind") == "speaker") & F.col("kind").isin("speaker", "spoken"))
    said = F.col("kind") == "spoken"
    content = F.array_sort(F.collect_list(F.when(said, F.struct("at", "line"))))
    return spoken.groupBy(F.col("file").alias(file_col), "speech_no").agg(
        F.max("scene").alias("scene"), F.max(F.regexp_replace("mark.text", r"\.\z", "")).alias("speaker"),
        F.count_if(said).alias("line_cnt"), F.array_join(content["line"], "\n").alias("content"))
