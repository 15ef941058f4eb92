"""Exact search for the highest inner products with ball trees.

Vectors are dealt into shards by a hash of their ids, and each shard gets a
ball tree. Blocks of queries descend a tree together: a node is visited only
by queries whose upper bound for it, ``q . centre + |q| radius``, reaches their
current k-th score, the more promising child first. Every block first searches
one shard; the k-th scores found there are the starting bounds in all others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.storage import stage

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
_LEAF = 128
_LARGEST = np.iinfo(np.int64).max


@dataclass
class Node:
    begin: int
    end: int
    centre: np.ndarray
    radius: float
    children: tuple = ()


@dataclass
class BallTree:
    ids: np.ndarray
    vectors: np.ndarray
    root: Node


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> BallTree:
    """Halve the vectors along their direction of largest extent until leaves are small."""
    order = np.arange(len(ids))

    def node(begin: int, end: int) -> Node:
        own = vectors[order[begin:end]]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        made = Node(begin, end, centre, float(away.max()))
        if end - begin > _LEAF and made.radius > 0:
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order[begin:end] = order[begin:end][np.argsort(own @ (other - one), kind="stable")]
            middle = (begin + end) // 2
            made.children = (node(begin, middle), node(middle, end))
        return made

    root = node(0, len(ids))
    return BallTree(ids[order], vectors[order], root)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors; those beyond 64 bits become the largest or smallest long."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if size < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object).reshape(a.shape) @ np.array([[int(x) for x in row] for row in b], object).reshape(b.shape).T
    return np.clip(exact, -_LARGEST, _LARGEST).astype(np.int64)


def search(tree: BallTree, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)``, each queries x k, of the best vectors that reach the bounds; free places score -2^63 + 1."""
    scores = np.full((len(queries), k), -_LARGEST)
    ids = np.full((len(queries), k), _LARGEST)
    lengths = np.linalg.norm(queries, axis=1)

    def ceilings(node: Node, asking: np.ndarray) -> np.ndarray:
        """Upper bounds, with room for rounding."""
        reach = lengths[asking] * node.radius
        return queries[asking] @ node.centre + reach * (1 + 1e-9) + 1e-9 * lengths[asking] * np.linalg.norm(node.centre) + 1

    def visit(node: Node, asking: np.ndarray) -> None:
        asking = asking[ceilings(node, asking) >= np.maximum(bounds[asking], scores[asking, -1])]
        if not len(asking):
            return
        if node.children:
            for child in sorted(node.children, key=lambda c: -ceilings(c, asking).sum()):
                visit(child, asking)
            return
        found = inner_products(queries[asking], tree.vectors[node.begin : node.end])
        own = tree.ids[node.begin : node.end]
        found[query_ids[asking, None] == own] = -_LARGEST
        better = found.max(axis=1) >= np.maximum(bounds[asking], scores[asking, -1])
        asking, found = asking[better], found[better]
        all_scores = np.hstack([scores[asking], found])
        all_ids = np.hstack([ids[asking], np.where(found == -_LARGEST, _LARGEST, own)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[asking] = np.take_along_axis(all_scores, best, axis=1)
        ids[asking] = np.take_along_axis(all_ids, best, axis=1)

    visit(tree.root, np.arange(len(queries)))
    return ids, scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _pack_tree(rows: pd.DataFrame) -> pd.DataFrame:
    tree = build_tree(rows["id"].to_numpy(np.int64), _matrix(rows["vector"]))
    return pd.DataFrame({"length": rows["length"].iloc[:1], "shard": rows["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    packed = pickle.dumps((rows["id"].to_numpy(np.int64), _matrix(rows["vector"]), rows["bound"].to_numpy(np.int64)))
    return pd.DataFrame({"length": rows["length"].iloc[:1], "block": rows["block"].iloc[:1], "queries": [packed]})


def _searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, packed in zip(batch.column(0), batch.column(1), strict=True):
                query_ids, queries, bounds = pickle.loads(packed.as_py())
                ids, scores = search(pickle.loads(tree.as_py()), query_ids, queries, bounds, k)
                found = scores > -_LARGEST
                columns = [np.repeat(query_ids, k).reshape(-1, k)[found], ids[found], scores[found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    return run


def _valid(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding", factor: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    Components become ``floor(factor * x)``, so scores are exact integers.
    Returns ``(query_id, rank, id, score)``, ranks from 1, ties to smaller ids,
    fewer than ``k`` rows where there are fewer candidates. A row is no
    candidate of queries with its own id. Vectors of different lengths are not
    compared. Rows take no part if the id is null or the vector is null, empty
    or holds a null or a number that is not finite. Rows that repeat an id are
    candidates each, and a repeated query is asked once.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _valid(F.col("vector")))
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * factor).cast("double")).alias("vector"), F.size("vector").alias("length"), "asks")
    lengths = rows.groupBy("length").agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("asking"))
    lengths = stage(lengths.select("length", F.ceil(F.col("n") / SHARD_VECTORS).alias("shards"), F.ceil(F.col("asking") / BLOCK_QUERIES).alias("blocks")), "lengths")
    rows = rows.join(lengths, "length")

    dealt = rows.select("length", F.pmod(F.xxhash64("id"), "shards").alias("shard"), "id", "vector")
    trees = stage(dealt.groupBy("length", "shard").applyInPandas(_pack_tree, "length int, shard long, tree binary"), "trees")
    asked = rows.where("asks").dropDuplicates(["id"]).select("length", "shards", F.pmod(F.xxhash64(F.lit("block"), "id"), "blocks").alias("block"), "id", "vector")
    asked = stage(asked, "queries")

    def ask(queries: DataFrame, shards: Column) -> DataFrame:
        blocks = queries.groupBy("length", "block").applyInPandas(_pack_queries, "length int, block long, queries binary")
        spread = blocks.join(lengths, "length").select("length", F.explode(shards).alias("shard"), "queries")
        return stage(trees.join(spread, ["length", "shard"]).select("tree", "queries").mapInArrow(_searcher(k), "query_id long, id long, score long"), "found")

    home = F.pmod(F.col("block"), F.col("shards"))
    first = ask(asked.withColumn("bound", F.lit(-_LARGEST)), F.array(home))
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    bounded = asked.join(bounds, F.col("id") == F.col("query_id"), "left").withColumn("bound", F.coalesce("kth", F.lit(-_LARGEST)))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda shard: shard != home)
    found = first.union(ask(bounded, others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
