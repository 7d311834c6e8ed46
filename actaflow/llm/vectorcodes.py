"""Short codes for embedding vectors.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of a small codebook.  The codebooks are learnt with Lloyd's
algorithm on whole numbers, so every cluster learns the same.

The vectors of a partition are put into cover trees once, one tree for each part,
and the trees are kept as a table.  Each round reads them and assigns whole
subtrees at a time.  Only the sums of the codebook entries leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.llm.covertree import Tree, assign, build
from actaflow.sources.tables import materialize

#: Vectors whose trees lie in one row.
CHUNK = 4096


def finite(vector: Column) -> Column:
    """Whether a vector has numbers only: none null, infinite or not a number."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def plant(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """Trees of all ``vectors`` (row, vector): a row holds the ``rows`` of up to
    ``CHUNK`` vectors and a tree for each part."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch.slice(at, CHUNK)
                points = whole_numbers(some["vector"].flatten().to_numpy().reshape(len(some), -1), scale)
                planted = [build(own).to_bytes() for own in np.split(points, parts, axis=1)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(some)], some["row"]), pa.array([planted])], ["rows", "trees"])

    return vectors.mapInArrow(trees, f"rows array<{vectors.schema['row'].dataType.simpleString()}>, trees array<binary>")


def refine(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean, rounded down, of the
    parts nearest to it.  An entry without parts stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            for planted in batch["trees"]:
                for part, tree in enumerate(planted):
                    _, moved, counts = assign(Tree.from_bytes(tree.as_py()), codebooks[part])
                    total[part] += np.column_stack([moved, counts])
        rows = [(part, i, row.tolist()) for part, book in enumerate(total) for i, row in enumerate(book)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "entry", "sums"])

    width = codebooks[0].shape[1] + 1
    found = (trees.select("trees").mapInArrow(sums, "part long, entry long, sums array<long>")
             .groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
    better = [book.copy() for book in codebooks]
    for part, entry, (*total, count) in found.collect():  # as many rows as the codebooks have entries
        if count:
            better[part][entry] = np.array(total) // count
    return better


def encode(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """The columns of each vector's row, then ``code`` (the number of the nearest
    entry for each part) and ``error`` (its squared distance to them)."""
    row = trees.schema["rows"].dataType.elementType

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, planted in zip(batch["rows"], batch["trees"]):
                code = np.zeros((len(rows.values), len(codebooks)), np.int64)
                error = np.zeros(len(code), np.int64)
                for part, (tree, book) in enumerate(zip(map(Tree.from_bytes, planted.as_py()), codebooks)):
                    nearest = assign(tree, book)[0]
                    code[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - book[nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(list(code)), pa.array(error)], ["row", "code", "error"])

    return trees.mapInArrow(codes, f"row {row.simpleString()}, code array<long>, error long").select("row.*", "code", "error")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (), parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[list[np.ndarray], DataFrame]:
    """The codebook of each part, and ``(id, *keep, code, error)`` for each vector.

    Numbers are multiplied by ``scale`` and rounded down; the results must be
    so small that squared distances fit in 63 bits.  Each codebook starts with
    the vectors of the smallest ids; of fewer than ``entries`` vectors it has
    one for each.  Vectors that are null, hold a null or are not finite are
    left out, and so are those whose length is not that of the smallest id's.
    A table without usable vectors gives no codebooks and no rows.
    """
    own = list(dict.fromkeys([id_col, *keep]))
    good = vectors.where(finite(F.col(vector_col)) & (F.size(vector_col) > 0))
    rows = good.select(F.struct(*own).alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = rows.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    size = len(first[0].vector) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} numbers can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == size)
    start = whole_numbers(np.array([x.vector for x in first if len(x.vector) == size]).reshape(-1, size), scale)
    codebooks = np.split(start, parts, axis=1)
    trees = materialize(plant(rows, parts, scale), "cover-trees")
    for _ in range(rounds if first else 0):
        codebooks = refine(trees, codebooks)
    return codebooks if first else [], encode(trees, codebooks)
