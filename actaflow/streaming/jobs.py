"""Structured Streaming jobs over newly landed files.

The jobs keep their progress (offsets, and what they must remember of earlier
rows) in a checkpoint folder on shared storage, so a stopped or
crashed run resumes where it left off and a replayed micro-batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.operators import digest as D
from actaflow.operators.classify import Rule
from actaflow.sources.tables import schema_of, stream_location
from actaflow.streaming.overdue import GROUPS, alerts, last_alerts
from actaflow.streaming.upsert import add_piece, join_pieces, newer_captures, read_merged, read_pieces

ITEMS = ("captured_at TIMESTAMP, pub_date DATE, article_id BIGINT, act_pos INT, kind STRING, text STRING, "
         "importance INT, section STRING, url STRING")
ITEM_KEY = ["article_id", "captured_at", "act_pos"]
CAPTURES = "article_id BIGINT, captured_at TIMESTAMP"


def _reader(spark: SparkSession, table: str, source: str, max_files: int | None) -> DataFrame:
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(schema_of(table))
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def capture_counts_query(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True):
    """Start a stream keeping per-(source, pub_date) distinct item counts of
    the capture log files under ``source`` current in the Parquet table
    ``out``.

    Items are deduplicated on ``item_id`` with streaming state (late items
    arriving weeks after their day still count once); the counts are a
    streaming aggregate whose full result, one row per source and day, is
    rewritten to ``out`` after every micro-batch.
    """
    items = _reader(spark, "capture_log", source, max_files).select("item_id", "source", "pub_date").dropDuplicates(["item_id"])
    counts = (items.where(F.col("pub_date").isNotNull()).groupBy("source", "pub_date")
              .agg(F.count(F.lit(1)).alias("total")))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def digest_items_query(spark: SparkSession, source: str, rules: list[Rule], current: str, items: str,
                       checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Start a stream that keeps digest items current as article files land
    under ``source``.

    Each micro-batch adds the items of its own articles to ``items``, then the
    times of their captures to ``current``, which is what makes the items count
    (see :func:`read_items`).  The work follows the batch, not the archive.
    """
    stream = _reader(spark, "articles", source, max_files).select(*D.ARTICLE_COLUMNS)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        fresh = newer_captures(batch, current)
        add_piece(D.digest_items(fresh, rules, keep=["captured_at"]).select("captured_at", *D.ITEM_COLUMNS), items)
        add_piece(fresh.select("article_id", "captured_at"), current)
        join_pieces(spark, items, lambda rows: rows.dropDuplicates(ITEM_KEY))
        join_pieces(spark, current)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_items(spark: SparkSession, items: str, current: str) -> DataFrame:
    """The items of each article's latest capture.  Items that a stopped run
    stored and its successor stored again count once."""
    latest = read_merged(spark, current, CAPTURES)
    stored = read_pieces(spark, items, ITEMS)
    return (stored.join(latest, ["article_id", "captured_at"], "left_semi")
            .dropDuplicates(["article_id", "act_pos"]).select(*D.ITEM_COLUMNS))


def overdue_query(spark: SparkSession, pages: str, log: str, out: str, checkpoint: str, hours: int = 24,
                  max_files: int | None = None, available_now: bool = True, groups: int = GROUPS):
    """Start a stream that adds an alert to ``out`` for every article that is
    listed under ``pages`` and not captured under ``log`` within ``hours``.  See
    :func:`actaflow.streaming.overdue.read_alerts`."""
    found = alerts(_reader(spark, "listing_pages", pages, max_files), _reader(spark, "capture_log", log, max_files), hours, groups)

    def add(batch: DataFrame, _batch_id: int) -> None:
        add_piece(batch, out)
        join_pieces(spark, out, last_alerts)

    writer = found.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
