"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Each text gets a 64-bit fingerprint.  Fingerprints within ``radius`` bits are
linked, and linked texts form a group named by its smallest id.

Candidates come from block keys.  The 64 bits are cut into ``radius + 2``
blocks; two fingerprints at most ``radius`` bits apart agree on at least two
whole blocks, so they meet under at least one pair of blocks.  Rows that meet
are compared bit-sliced (see ``bitslice``).  A key with many fingerprints is
split into chunks, and every two chunks meet in a task of their own, so no
task holds a whole hot group and no pair is lost.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from actaflow.llm.bitslice import linked_groups
from actaflow.llm.components import connected_components
from actaflow.sources.tables import materialize

#: Shingles hashed at a time, which bounds the memory of one very long text.
SLICE = 1 << 16
#: Fingerprints of one key that are compared in one task.
CHUNK = 4096


def fingerprint_of(text: str | None, words: int) -> int:
    """SimHash of ``text`` as a signed 64-bit number.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.
    Every shingle of ``words`` words counts, repeats included; a shorter text
    is one shingle; a text without words (or null) has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    last = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, SLICE):
        part = found[at:min(at + SLICE, last) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int) -> Column:
    """Column of ``fingerprint_of`` each text."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return simhash(text)


def _block_masks(radius: int) -> list[int]:
    """Bit masks of every pair of the ``radius + 2`` blocks."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join every two nodes of ``prints`` (node, fp; one
    row per fingerprint) within ``radius`` bits, directly or over others.

    A group of n close fingerprints gives about n links, not all its pairs.
    """
    masks = F.array(*[F.lit(m) for m in _block_masks(radius)])
    keyed = prints.select("node", "fp", F.posexplode(masks).alias("i", "mask")).select(
        "node", "fp", F.xxhash64("i", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fp"), chunks).cast("int")
    meets = (keyed.join(sizes, "key")
             .select("key", "node", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "node", "fp"))
    return (meets.repartition("key").sortWithinPartitions("key")
            .mapInPandas(partial(_link_batches, radius=radius), "a long, b long").distinct())


def _link_batches(batches, radius: int):
    """Links of each key's rows; rows come sorted by key, and a key may go on
    in the next batch."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        tail = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1])) if len(rows) else 0
        held = rows.iloc[tail:]
        yield _links_of(rows.iloc[:tail], radius)
    if held is not None:
        yield _links_of(held, radius)


def _links_of(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    node = rows["node"].to_numpy(np.int64)
    root = linked_groups(rows["key"].to_numpy(np.int64), rows["fp"].to_numpy(np.int64).view(np.uint64), radius)
    joined = root != np.arange(len(root))
    return pd.DataFrame({"a": node[root[joined]], "b": node[joined]})


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fp, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``radius`` bits apart.  Texts without words share fingerprint 0 and are
    linked like any other.  Rows without an id link nothing by themselves:
    they take the group of their fingerprint, null if no row with an id has it.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("id"),
                                     fingerprint(F.col(text_col), words).alias("fp")), "simhash-prints")
    nodes = materialize(prints.groupBy("fp").agg(F.min("id").alias("node")), "simhash-nodes")
    groups = connected_components(links(nodes.where("node is not null"), radius))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
