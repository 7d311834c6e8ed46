"""Article tables that grow by batches, where the latest capture wins.

A table is a folder of pieces, one per merged batch.  A piece holds the batch's
captures that are newer than those stored, and it counts from the moment Spark
marks its write as done.  No file is ever changed: a run that stops half way
leaves a piece that nobody reads, and a batch applied again adds no rows.
Readers pick the latest capture of each article from two narrow columns.

So that readers need not open a piece for every batch there ever was, pieces
are joined, sixteen at a time, into larger ones.  A joined piece holds an empty
file for each piece it replaces, so it takes over from them at the moment its
write is done.  The replaced pieces stay for those who still read them;
``replaced_pieces`` lists them for removal.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from actaflow.operators.articles import current_articles


#: Pieces of a level that are joined into one of the next level.
JOINED = 16
REPLACES = "_replaces-"


def _pieces(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Names of the pieces that count, and of those that others have replaced."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/*/_*")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    names = [str(mark.getPath()).rsplit("/", 2)[1:] for mark in found or []]
    finished = {piece for piece, mark in names if mark == "_SUCCESS"}
    replaced = {mark.removeprefix(REPLACES) for piece, mark in names if piece in finished and mark.startswith(REPLACES)}
    return sorted(finished - replaced), sorted(finished & replaced)


def live_pieces(spark: SparkSession, table: str) -> list[str]:
    """Folders whose rows make up the table."""
    return [f"{table}/{piece}" for piece in _pieces(spark, table)[0]]


def replaced_pieces(spark: SparkSession, table: str) -> list[str]:
    """Folders that only readers who began before the last joining still need.
    They can be deleted in any order."""
    return [f"{table}/{piece}" for piece in _pieces(spark, table)[1]]


def read_pieces(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All stored rows, some of them superseded; none before the first merge."""
    paths = live_pieces(spark, table)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_piece(rows: DataFrame, table: str) -> None:
    rows.write.parquet(f"{table}/0-{uuid.uuid4().hex}")


def join_pieces(spark: SparkSession, table: str, latest: Callable[[DataFrame], DataFrame] = current_articles) -> None:
    """Join the pieces of each level that has ``JOINED`` or more.

    ``latest`` drops superseded rows; applied to parts of a table and then to
    what is left of them, it must give what it gives for the whole.  A row is
    written once a level, so a table of n pieces costs log n writes a row.
    """
    levels = defaultdict(list)
    for piece in _pieces(spark, table)[0]:
        levels[int(piece.split("-")[0]) if "-" in piece else 0].append(piece)
    for level, pieces in levels.items():
        if len(pieces) < JOINED:
            continue
        joined = f"{table}/{level + 1}-{uuid.uuid4().hex}"
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(joined)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for piece in pieces:
            files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, REPLACES + piece)).close()
        rows = spark.read.option("mergeSchema", True).parquet(*[f"{table}/{piece}" for piece in pieces])
        latest(rows).write.mode("append").parquet(joined)


def newer_captures(batch: DataFrame, table: str) -> DataFrame:
    """The latest capture of each article in ``batch``, where ``table`` has
    neither that capture nor a later one.  Of the table, only the article ids
    and capture times are read."""
    stored = read_pieces(batch.sparkSession, table, "article_id BIGINT, captured_at TIMESTAMP").alias("stored")
    fresh = current_articles(batch).alias("fresh")
    known = F.expr("stored.article_id = fresh.article_id and stored.captured_at >= fresh.captured_at")
    return fresh.join(stored, known, "left_anti")


def merge_latest(batch: DataFrame, table: str) -> None:
    """Merge ``batch`` into ``table``.  Batches may come in any order, and more
    than once.  A stored piece that can't be read stops the merge."""
    add_piece(newer_captures(batch, table), table)
    join_pieces(batch.sparkSession, table)


def read_merged(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """One row per article: its latest capture."""
    return current_articles(read_pieces(spark, table, schema))
