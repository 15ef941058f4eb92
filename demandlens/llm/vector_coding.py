"""Vectors compressed to one short code per part, with codebooks learned from all of them.

A vector is cut into equal parts. Each part position has a codebook, improved
in rounds: every part goes to its nearest entry, and every entry moves to the
mean of its parts. Components are whole numbers throughout, so the result
doesn't depend on how rows are spread over tasks.

Vectors are planted in trees once (see ``dual_tree``). A round then walks the
trees of every shard, and only sums and counts per entry reach the driver.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm import dual_tree
from demandlens.llm.storage import stage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
SHARD_VECTORS = 32_768
# Scaled components are kept within this, so that squared distances fit 64 bits.
LARGEST = 2**28


def scaled(values: np.ndarray) -> np.ndarray:
    """Components as whole numbers, rounded down after scaling."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _plant(parts: int, length: int):
    """A ``mapInArrow`` function from (id, label, vector) to shards with a tree per part."""

    def shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = scaled(np.concatenate([b.column(2).flatten().to_numpy(zero_copy_only=False) for b in batches])).reshape(-1, length)
        trees = [dual_tree.build(part) for part in np.split(vectors, parts, axis=1)]
        ends = pa.array([0, len(table)], pa.int32())
        kept = [pa.ListArray.from_arrays(ends, table.column(i).combine_chunks()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*kept, pa.array([pickle.dumps(trees)], pa.binary())], names=["ids", "labels", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting += [batch] if len(batch) else []
            if sum(map(len, waiting)) >= SHARD_VECTORS:
                yield shard(waiting)
                waiting = []
        if waiting:
            yield shard(waiting)

    return run


def _totals(codebooks: Sequence[np.ndarray]):
    """A ``mapInArrow`` function from shards to the sum of every component and the number of parts per entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees in batch.column(0):
                for part, (tree, entries) in enumerate(zip(pickle.loads(trees.as_py()), codebooks, strict=True)):
                    found = dual_tree.nearest(tree, entries)
                    entry, place = (axis.ravel() for axis in np.indices(entries.shape))
                    columns = [np.full(entries.size, part), entry, place, found.sums.ravel(), found.counts[entry]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "total", "n"])

    return run


def _encode(codebooks: Sequence[np.ndarray]):
    """A ``mapInArrow`` function from shards to ``(id, label, code, error)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                codes, error = [], 0
                for tree, entries in zip(pickle.loads(batch.column(2)[i].as_py()), codebooks, strict=True):
                    entry = dual_tree.nearest(tree, entries, each=True).entry
                    points = np.empty_like(tree.points)
                    points[tree.order] = tree.points
                    error = error + ((points - entries[entry]) ** 2).sum(axis=1)
                    codes.append(entry.astype(np.uint8))
                texts = [row.tobytes().hex() for row in np.stack(codes, axis=1)]
                ids, labels = (batch.column(c)[i].values for c in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(texts), pa.array(error, pa.int64())], names=["id", "label", "code", "error"])

    return run


def codebook_digest(codebooks: Sequence[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """``(id, label, code, error)`` of every vector, and the codebooks.

    A code has two hexadecimal digits per part, the index of its nearest entry.
    The error is the squared distance between the scaled vector and what its
    code stands for. Codebooks start as the parts of the vectors of smallest id;
    entries that no part is nearest to stay as they are.

    Vectors that are null, or hold nulls, infinities or NaN, take no part, nor
    do those of another length than the one with the smallest id. Rows that
    repeat an id are vectors of their own. Without vectors the result is empty.
    """
    strange = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & ~strange & (F.size("vector") > 0))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    first = [r["vector"] for r in rows.orderBy("id", "vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = scaled(np.array([v for v in first if len(v) == length], float).reshape(-1, length))
    codebooks = np.split(start, parts, axis=1)

    planted = rows.where(F.size("vector") == length).mapInArrow(_plant(parts, length), f"ids array<{types['id']}>, labels array<{types['label']}>, trees binary")
    shards = stage(planted, "vector-trees")
    for _ in range(rounds if first else 0):
        totals = shards.select("trees").mapInArrow(_totals(codebooks), "part long, entry long, place long, total long, n long")
        sums = totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        for r in sums.collect():
            codebooks[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]
    return shards.mapInArrow(_encode(codebooks), f"id {types['id']}, label {types['label']}, code string, error long"), codebooks
