"""Token-id files: documents in id order, tokenized and ended, as shards of
wavelet matrices."""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actaflow.llm.binaryfiles import read_binary, write_binary
from actaflow.llm.wavelet import Shard, Wavelet, load_shards
from actaflow.llm.wordcache import library_encoder
from actaflow.sources.tables import materialize

#: A block of a shard ends with the document that brings it to so many ids,
#: which bounds a task's memory.
BLOCK = 8_000_000
#: Blocks of a file at most, about half a gigabyte.
BLOCKS = 32
#: Stands for a missing id in the files.
NO_ID = -(1 << 63)


def _blocks(batches, path: str, end_id: int, block_ids: int):
    encoder, parts, size = library_encoder(path), [], 0

    def block() -> pa.RecordBatch:
        docs, lengths, ids = map(np.concatenate, zip(*parts))
        parts.clear()
        return pa.RecordBatch.from_pydict({"data": pa.array([Shard(docs, lengths, Wavelet.of(ids)).dump()], pa.binary())})

    for batch in batches:
        docs = batch["id"].to_numpy()
        ids, lengths = encoder.many(batch["text"])
        ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
        while len(docs):
            # The documents up to the one that fills the block.
            n = int(np.searchsorted(np.cumsum(lengths), block_ids - size)) + 1
            cut = int(lengths[:n].sum())
            parts.append((docs[:n], lengths[:n], ids[:cut]))
            docs, lengths, ids, size = docs[n:], lengths[n:], ids[cut:], size + cut
            if size >= block_ids:
                yield block()
                size = 0
    if parts:
        yield block()


def write_token_files(docs: DataFrame, out: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      block_ids: int = BLOCK) -> None:
    """Write the ids of every text, each followed by ``end_id``, to shard files
    in the new folder ``out``; file names and blocks follow the document id.

    Null texts count as empty.  Rows that share an id are ordered by text.
    Rows without an id come first.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    write_binary(ordered.mapInArrow(partial(_blocks, path=tokenizer, end_id=end_id, block_ids=block_ids), "data binary"), out, BLOCKS)


def _documents(batches):
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            at = 0
            for shard in load_shards(data):
                ends = np.cumsum(shard.lengths)
                ids, starts = shard.tokens.ids().astype("<u4"), ends - shard.lengths
                yield pd.DataFrame({"id": shard.doc_ids, "path": path, "start": at + starts, "n_tokens": shard.lengths,
                                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})
                at += int(ends[-1])


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document in the shard
    files of ``out``; ``start`` counts the ids of all documents before it."""
    rows = materialize(read_binary(spark, out).mapInPandas(
        _documents, "id long, path string, start long, n_tokens long, ids_crc32 long"), "token-files")
    # One row a file.  A task's files are numbered after a "c".
    number = lambda pattern: F.regexp_extract("path", pattern, 1).cast("long")
    before = F.sum("size").over(Window.orderBy(number(r"part-(\d+)"), number(r"-c(\d+)[^/]*$")).rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("size")).select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(files, "path").select(F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
