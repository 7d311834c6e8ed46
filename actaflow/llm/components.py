"""Connected components of a link table, for any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actaflow.sources.tables import materialize


def _hang(links: DataFrame, wider: bool) -> DataFrame:
    """Hang neighbours of each node u under the smallest node next to u: the
    larger ones if ``wider``, else the smaller ones and u itself."""
    both = links if not wider else links.union(links.select("b", "a"))
    # Links run from the smaller node a to the larger node b.
    near = both.toDF("v", "u")
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(least, "u")
    moved = joined.where("v > u") if wider else joined
    out = moved.select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not wider:
        out = out.union(least.select("m", "u"))
    return out.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b: long) that is
    not the smallest of its component; ``component`` is that smallest node.

    Each round hangs larger, then smaller neighbours under the smallest one
    near them, which about halves the longest chain.  It ends when nothing
    moves.  Rounds are written to the shared folder, so a lost executor costs
    no earlier round.
    """
    now = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(),
                      "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        now = materialize(_hang(_hang(now, True), False), "components")
