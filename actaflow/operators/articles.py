"""Article-table operators: capture identity, selections and ordering.

An article can be captured several times; a capture is identified by
``(article_id, captured_at)`` and rows equal in that pair are copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actaflow.operators.dates import day_from_text
from actaflow.sources.tables import materialize

CAPTURE_KEY = ["article_id", "captured_at"]


def distinct_captures(articles: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per capture (exact repeated rows once).

    Only ``columns`` (plus the capture key) are carried, so Catalyst prunes the
    Parquet scan and the shuffle moves just those columns.  The deduplication
    aggregates map-side first, so a hot article key does not land whole in
    one task.
    """
    cols = list(dict.fromkeys(CAPTURE_KEY + list(columns or articles.columns)))
    return articles.select(*cols).dropDuplicates(CAPTURE_KEY)


def current_articles(articles: DataFrame, columns: Sequence[str] | None = None, keep: Column | None = None) -> DataFrame:
    """Latest capture per ``article_id`` (greatest ``captured_at``), of those
    that ``keep`` selects.

    The latest capture time is found from two narrow columns of all rows.
    Only rows that pass ``keep`` are then read in full and joined to it, so the
    filter reaches the scan and other texts are never shuffled.  An article
    whose latest capture fails ``keep`` gives no row.

    The capture key is one struct column: structs are equal where their nulls
    are, and copies are dropped where the join has put them, so that texts are
    shuffled a single time.
    """
    capture = F.struct(*CAPTURE_KEY).alias("_capture")
    newest = articles.groupBy("article_id").agg(F.max("captured_at").alias("captured_at")).select(capture)
    others = [c for c in dict.fromkeys(columns or articles.columns) if c not in CAPTURE_KEY]
    rows = (articles if keep is None else articles.where(keep)).select(capture, *others)
    return rows.join(newest, "_capture", "left_semi").dropDuplicates(["_capture"]).select("_capture.*", *others)


def relevant(col: Column | None = None, threshold: int = 3) -> Column:
    """Ranked relevant by people: relevancia not null and >= threshold."""
    col = F.col("relevancia") if col is None else col
    return col.isNotNull() & (col >= threshold)


def select_relevant(articles: DataFrame, threshold: int = 3) -> DataFrame:
    """Distinct captures with relevancia >= ``threshold``."""
    cols = ["relevancia", "secao", "pub_date", "orgao", "fulltext", "url"]
    return distinct_captures(articles.where(relevant(threshold=threshold)), cols)


def select_history(articles: DataFrame, after: str = "2021-01-01",
                   secao: int = 2, threshold: int = 3) -> DataFrame:
    """Relevant section-``secao`` captures whose text date ``data_pub``, read
    strictly as yyyy-MM-dd, falls after ``after``."""
    day = day_from_text(F.col("data_pub"))
    cond = relevant(threshold=threshold) & (F.col("secao") == secao) & (day > F.lit(after).cast("date"))
    return distinct_captures(articles.where(cond), ["relevancia", "data_pub", "orgao", "fulltext"])


def select_day(articles: DataFrame, first: str | dt.date = "2021-03-04",
               last: str | dt.date | None = None) -> DataFrame:
    """Captures published between ``first`` and ``last`` inclusive.  The
    range predicate reaches the Parquet scan (and partition pruning when
    the table is partitioned by ``pub_date``)."""
    last = first if last is None else last
    cond = F.col("pub_date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))
    return distinct_captures(articles.where(cond), ["pub_date", "secao", "orgao"])


def phrase_search(articles: DataFrame, phrase: str = "decidi vetar",
                  agency: str = "Presidência da República", secao: int = 1) -> DataFrame:
    """Section-1 articles of an agency whose text contains ``phrase``
    (case-insensitive), such as the day's veto messages."""
    cond = ((F.col("secao") == secao) & (F.instr(F.col("orgao"), agency) > 0)
            & F.col("fulltext").rlike("(?iU)\\Q" + phrase + "\\E"))
    return distinct_captures(articles.where(cond), ["pub_date", "orgao"])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                stable: bool = True) -> DataFrame:
    """Dense 1..n numbering of all rows in ``order`` without a single-task
    window.

    Rows are range-partitioned and sorted on the key (a distributed sort),
    each partition is counted, and a row's rank is the rows in earlier
    partitions plus its position inside its own.  The sorted data is
    written out first so that both passes see the same partitioning even if
    an executor is lost and the sampling of range bounds reruns.  ``order``
    must be a total order (end it with a unique key).
    """
    sort_cols = list(order)
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    if stable:
        ordered = materialize(ordered, "global_rank")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the size is bounded by the partition count.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranked.withColumn(rank_col, F.col("_off") + local + 1).drop("_pid", "_mid", "_off")


def shuffle_history(articles: DataFrame, seed: int = 42, after: str = "2021-01-01") -> DataFrame:
    """select_history in a random order that depends only on the rows and
    ``seed``: the sort key is a 64-bit hash of seed and capture key, with
    the key itself breaking hash ties."""
    hist = select_history(articles, after=after)
    h = F.xxhash64(F.lit(seed), F.col("article_id"), F.col("captured_at"))
    keyed = hist.select("article_id", "captured_at", h.alias("_h"))
    ranked = global_rank(keyed, [F.col("_h"), F.col("article_id"), F.col("captured_at")], "shuffle_rank")
    return ranked.select("article_id", "captured_at", F.col("shuffle_rank").cast("long"))
