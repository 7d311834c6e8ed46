"""Removal of lines that many pages of a site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.sources.tables import materialize

#: Boilerplate lines of all hosts that may be broadcast.
BROADCAST_LINES = 1_000_000
#: Parts that each host's pages are dealt to when there are more.
PARTS = 256


def _site(host: Column) -> Column:
    return F.coalesce(host.cast("string"), F.lit(""))


def boilerplate_lines(docs: DataFrame, ratio: float, min_pages: int, host: Column, key: Column, text: Column) -> DataFrame:
    """Per host, the hashes of lines on more than ``ratio`` of its pages and on
    at least ``min_pages``, each with the smallest page key that has it.

    A host has at most (its mean lines per page / ratio) such lines, however
    large it is, so the arrays stay short.  Counts are summed before the
    shuffle, so a hot host or line does not gather in one task.
    """
    pages = docs.select(_site(host).alias("host"), key.alias("key"), text.alias("text"))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    # The outer form of explode: Spark guards the plain one with a filter that
    # computes the array a second time.
    lines = pages.select("host", "key", F.explode_outer(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))).alias("line")).where("line is not null")
    counts = (lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("key").alias("first"))
              .where(F.col("n") >= min_pages))
    return (counts.join(totals, "host")
            .where(F.col("n") > ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list(F.struct("line", "first")).alias("found")))


def drop_boilerplate(docs: DataFrame, ratio: float = 0.03, min_pages: int = 5, host_col: str = "source",
                     id_col: str = "doc_id", text_col: str = "text", broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """``docs`` with site boilerplate cut from the text column.

    A line goes from a page when more than ``ratio`` of the host's pages, and
    at least ``min_pages`` of them, hold it.  The page with the smallest id
    keeps it, so nothing is lost from the corpus altogether, not even when a
    host serves one page under thousands of addresses.  Blank lines are never
    boilerplate.  Pages without a host (null or empty) form a host of their own.  Null texts
    stay null; a text whose lines all go becomes empty.  All rows and columns
    are kept.

    The lines are broadcast if there are at most ``broadcast_lines``, and no
    text is shuffled.  Otherwise pages meet them in ``PARTS`` parts a host, so
    a hot host is spread over many tasks.
    """
    found = materialize(boilerplate_lines(docs, ratio, min_pages, F.col(host_col), F.col(id_col), F.col(text_col)), "boilerplate")
    # One column holds the row, so columns of any name can come along.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), _site(F.col(host_col)).alias("host"))
    if (found.agg(F.sum(F.size("found"))).first()[0] or 0) <= broadcast_lines:
        joined = rows.join(F.broadcast(found), "host", "left")
    else:
        part = F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int")
        parts = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        joined = rows.withColumn("part", part).join(parts, ["host", "part"], "left")
    text, key = F.col("row").getField(text_col), F.col("row").getField(id_col)
    lines = F.split(text, "\n")
    here = F.array_intersect(F.transform(lines, lambda x: F.xxhash64(x)), F.col("found.line"))
    firsts = F.map_from_entries("found")
    gone = F.filter(here, lambda h: ~firsts[h].eqNullSafe(key))
    cut = F.when(F.coalesce(F.size("gone"), F.lit(0)) > 0, F.array_join(
        F.filter(lines, lambda x: ~F.array_contains("gone", F.xxhash64(x))), "\n")).otherwise(text)
    marked = joined.select("row", F.when(F.col("found").isNotNull(), gone).alias("gone"))
    return marked.select(*[(cut if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
