"""Alerts for listed articles that are not captured in time.

Listing pages and log items arrive as streams, in any order.  For each link,
the state keeps when it was first listed and first captured.  Links are dealt
into groups, as Spark spends milliseconds on each state that it hands over, and
a timer waits for the next deadline of a group.  The latest time in either stream is the clock.  Once it
passes the deadline of an article without a capture, an alert is given.  A
capture that comes in later completes the alert, or withdraws it if it was made
in time after all.

Spark drops rows that lie behind its clock, the watermark.  No row may be dropped
here, so the times shown to Spark are put a century ahead, and its clock
stays as far behind them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from actaflow.sources.listing import listed_entries
from actaflow.streaming.upsert import read_pieces

CENTURY = 36_525
HOUR = 3_600_000_000
#: Stands for what is not known yet, and is later than any time.
NEVER = 1 << 60
#: Groups of links.  With more, a small batch rewrites less state, and a large
#: one takes longer.
GROUPS = 4096
#: Days and microseconds since 1970.
SEEN = "url string, day long, listed long, captured long"
ALERTS = SEEN + ", number long, overdue boolean"


def sightings(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Links with the day and time of their listing or the time of their capture.
    Other rows give an empty link, as their time still moves the clock."""
    never = F.lit(NEVER)
    links = F.transform(listed_entries(F.col("html")), lambda entry: entry["url"])
    listed = pages.select(F.explode_outer(links).alias("url"), F.unix_date("pub_date").cast("long").alias("day"),
                          F.unix_micros("fetched_at").alias("listed"), never.alias("captured"), F.unix_micros("fetched_at").alias("at"))
    captured = log.select(F.when(F.col("source") == "capture", F.col("url")).alias("url"), never.alias("day"), never.alias("listed"),
                          F.unix_micros("captured_at").alias("captured"), F.unix_micros("captured_at").alias("at"))
    return listed.unionByName(captured).na.fill("", ["url"])


def _earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each link of a batch, so that a link with very many rows
    doesn't send them all to one task."""
    for batch in batches:
        first = batch.groupby("url", as_index=False)[["day", "listed", "captured"]].min()
        yield first.assign(at=batch["at"].max())


def _pack(links: dict[str, list]) -> bytes:
    return zlib.compress(json.dumps(links).encode(), 1)


def _unpack(data: bytes) -> dict[str, list]:
    return json.loads(zlib.decompress(data))


def _watch(hours: int) -> Callable:
    def watch(_key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        links, changed = _unpack(state.get[0]) if state.exists else {}, set()
        for batch in batches:
            if not len(batch):  # a timer that goes off brings no rows
                continue
            for url, *times in zip(*(batch[column].tolist() for column in ("url", "day", "listed", "captured"))):
                if not url:
                    continue
                link = links.setdefault(url, [NEVER, NEVER, NEVER, 0, False])
                if (first := [*map(min, link, times)]) != link[:3]:
                    link[:3] = first
                    changed.add(url)
        clock, due, found = state.getCurrentWatermarkMs(), NEVER, []
        for url, link in links.items():
            _, listed, captured, number, before = link
            deadline = listed + hours * HOUR
            missed = listed < NEVER and captured > deadline
            overdue = missed and deadline // 1000 < clock
            if overdue != before or overdue and url in changed:
                link[3:] = number + 1, overdue
                found.append([url, *link])
            if missed and not overdue:
                due = min(due, deadline // 1000)
        if found:
            yield pd.DataFrame(found, columns=["url", "day", "listed", "captured", "number", "overdue"])
        if changed or found:
            state.update((_pack(links),))
        if due < NEVER:
            state.setTimeoutTimestamp(max(due, clock + 1))

    return watch


def alerts(pages: DataFrame, log: DataFrame, hours: int = 24, groups: int = GROUPS) -> DataFrame:
    """Stream of alerts from the streams of listing pages and log items.  The
    alerts of a link are numbered, and the last one holds.  ``groups`` must
    stay the same for as long as a checkpoint is used."""
    first = sightings(pages, log).mapInPandas(_earliest, SEEN + ", at long")
    clocked = first.select(F.pmod(F.xxhash64("url"), F.lit(groups)).alias("group"), "url", "day", "listed", "captured",
                           F.timestamp_micros(F.col("at") + CENTURY * 24 * HOUR).alias("clock"))
    clocked = clocked.withWatermark("clock", f"{CENTURY} days")
    return clocked.groupBy("group").applyInPandasWithState(_watch(hours), ALERTS, "links binary", "update", GroupStateTimeout.EventTimeTimeout)


def last_alerts(rows: DataFrame) -> DataFrame:
    """The last alert of each link."""
    last = rows.groupBy("url").agg(F.max(F.struct("number", "overdue", "day", "listed", "captured")).alias("last"))
    return last.select("url", "last.*")


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts in force: ``(url, pub_date, listed_at, captured_at)``."""
    last = last_alerts(read_pieces(spark, table, ALERTS)).where("overdue")
    return last.select("url", F.date_from_unix_date(F.col("day").cast("int")).alias("pub_date"), F.timestamp_micros("listed").alias("listed_at"),
                       F.when(F.col("captured") < NEVER, F.timestamp_micros("captured")).alias("captured_at"))
