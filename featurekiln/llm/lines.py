"""Removal of repeated passages by overlapping three-line windows.

Every three consecutive lines of a text make a window.  A window that occurs more than once keeps its
first place, by ``doc_id`` and then by position; at every later place its three lines are covered, and
lines covered by any window are taken out.  Each line taken out still stands at an earlier place, so no
content is lost.  Windows of blank lines only do not count, and texts of fewer than three lines never
change.

Hot passages are aggregated before they are shuffled, and the window tables are joined on the window, so
adaptive execution can split the tasks of a passage that a third of all texts hold.

A null text stays null.  A text may end up empty.  Rows without ``doc_id`` come first in the order.  Rows
equal in ``doc_id`` and text are one document and keep or lose the same lines.  All other columns are
passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """One row for each window: its two hashes and ``at``, its place (document, position)."""

    def content(start: Column) -> Column:
        return F.array_join(F.slice(F.col("lines"), start + 1, window), "\n")

    starts = F.sequence(F.lit(0), F.size("lines") - window)
    return (docs.select("id", "copy", F.split("text", "\n").alias("lines"))
            .where(F.size("lines") >= window)
            .select("id", "copy", F.posexplode(F.transform(starts, content)).alias("pos", "passage"))
            .where(F.col("passage").rlike(r"\S"))
            .select(F.xxhash64("passage").alias("h1"), F.hash("passage").alias("h2"),
                    F.struct("id", "copy", "pos").alias("at")))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id``, ``copy`` and the sorted start positions of windows that occurred before, for each document."""
    windows = _windows(docs, window)
    first = (windows.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .where("first <> last"))
    later = windows.join(first, ["h1", "h2"]).where("at <> first")
    return later.groupBy("at.id", "at.copy").agg(F.sort_array(F.collect_set("at.pos")).alias("starts"))


def without_windows(lines: Column, starts: Column, window: int = WINDOW) -> Column:
    """``lines`` without those that the windows at ``starts`` (sorted, from 0) cover."""
    def gap(i: Column) -> Column:
        since = F.when(i == 0, 0).otherwise(F.get(starts, i - 1) + window)
        until = F.coalesce(F.get(starts, i), F.size(lines))
        return F.slice(lines, since + 1, F.greatest(F.lit(0), until - since))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), gap))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; ``removed`` names an extra column for their line count."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row.alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("copy"))
    found = repeated_windows(keyed.select("id", "copy", "row.text"), window)
    joined = (keyed.join(found.withColumnsRenamed({"id": "of", "copy": "of_copy"}),
                         (F.col("copy") == F.col("of_copy")) & F.col("id").eqNullSafe(F.col("of")), "left")
              .withColumn("lines", F.when(F.col("starts").isNotNull(), F.split("row.text", "\n")))
              .withColumn("kept", without_windows(F.col("lines"), F.col("starts"), window)))
    columns = [F.coalesce(F.array_join("kept", "\n"), "row.text").alias(c) if c == "text"
               else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias(removed))
    return joined.select(*columns)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines that took."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs, removed="removed_lines")
