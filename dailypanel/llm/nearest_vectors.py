"""Approximate nearest neighbours by inner product, with an inverted multi-index.

1. Two codebooks, one for each half of the vectors, are fitted on a bounded
   sample. Every vector lies in the cell named by its nearest centroid in each half.
2. A query visits cells in the order of their summed centroid products, taken
   from a heap that knows the next pair of either row, until the cells hold
   enough vectors. How many are enough is measured: sampled queries are
   answered exactly, and the search goes as far as their neighbours needed.
3. The cells of one first-half centroid are stored together, in blocks of bounded size. A task
   holds one block and streams the queries that visit it; the products of the original vectors rank what it finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypanel.llm.common import read, stored

#: Vectors on which the codebooks are fitted, and sampled queries that are answered exactly.
SAMPLE, TRIALS = 20_000, 200
#: Most centroids in a codebook.
CENTROIDS = 64
#: Share of the true neighbours of the sampled queries that the visited cells must hold.
RECALL = 0.95
#: Vectors in one block of the index.
BLOCK = 4000
INDEXED = "vec_id long, row int, cell int, embedding array<double>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared: with an id, finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1) if len(flat) else np.empty((0, 0))


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x @ centroids.T - (centroids ** 2).sum(axis=1) / 2).argmax(axis=1)


def fit_codebook(x: np.ndarray, size: int, steps: int = 15) -> np.ndarray:
    """Centroids of the rows of ``x`` by Lloyd's algorithm."""
    centroids = x[np.random.default_rng(0).choice(len(x), size, replace=False)]
    for _ in range(steps):
        nearest = nearest_centroid(x, centroids)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, x)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) by falling ``first[i] + second[j]``, until their ``counts`` add up to ``enough``."""
    rows, columns = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, seen = [(-a[0] - b[0], 0, 0)], 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cell = rows[i], columns[j]
        seen += int(counts[cell])
        yield cell
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class MultiIndex:
    """Codebooks of both halves, the number of vectors in each cell, and how many vectors a search visits."""

    def __init__(self, sample: np.ndarray):
        size = min(CENTROIDS, max(1, int(len(sample) ** 0.5) // 2))
        self.half = sample.shape[1] // 2
        self.books = fit_codebook(sample[:, :self.half], size), fit_codebook(sample[:, self.half:], size)
        self.counts = np.zeros((size, size), np.int64)
        self.enough = 0

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest_centroid(x[:, :self.half], self.books[0]), nearest_centroid(x[:, self.half:], self.books[1])

    def visit(self, query: np.ndarray, enough: int | None = None) -> Iterator[tuple[int, int]]:
        return visited_cells(self.books[0] @ query[:self.half], self.books[1] @ query[self.half:], self.counts,
                             self.enough if enough is None else enough)

    def needed(self, query: np.ndarray, neighbours: np.ndarray) -> list[int]:
        """For each of the ``neighbours``, how many vectors a search visits until it has seen its cell."""
        waiting, seen, out = list(zip(*(c.tolist() for c in self.cells(neighbours)))), 0, []
        for cell in self.visit(query, int(self.counts.sum())):
            seen += int(self.counts[cell])
            out += [seen] * waiting.count(cell)
        return out


def best_of(queries: np.ndarray, ids: np.ndarray, own: np.ndarray, members: np.ndarray, visited: np.ndarray | None,
            k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the (number, ids, products) of its k nearest ``members``, ties to smaller ids.

    The matrix product serves to leave out the others. What is near enough is multiplied again
    row by row, so that equal vectors get equal products wherever they are stored.
    """
    rough = queries @ members.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    if visited is not None:
        rough[~visited] = -np.inf
    for n, row in enumerate(rough):
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= least - 1e-12 * max(1.0, abs(least))) & (row > -np.inf) if least > -np.inf else row > -np.inf)
        exact = (members[near] * queries[n]).sum(axis=1)
        order = np.lexsort((ids[near], -exact))[:k]
        yield n, ids[near][order], exact[order]


def _index(index: MultiIndex):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, cell = index.cells(matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(row, pa.int32()), pa.array(cell, pa.int32()),
                                                  batch.column("embedding")], names=["vec_id", "row", "cell", "embedding"])
    return run


def _exact(trials: np.ndarray, own: np.ndarray, k: int):
    """The k nearest of each batch for every sampled query."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, ids = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            at = {v: i for i, v in enumerate(ids.tolist())}
            for n, found, products in best_of(trials, ids, own, members, None, k) if at else ():
                vectors = [members[at[v]] for v in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n] * len(found), pa.int64()), pa.array(found), pa.array(products), pa.array(vectors, pa.list_(pa.float64()))],
                    names=["trial", "vec_id", "score", "embedding"])
    return run


def _routes(index: MultiIndex):
    """Each query once for every first-half centroid that it visits, with the second-half centroids visited there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows, cells = [], [], []
            for n, query in enumerate(matrix(batch.column("embedding"))):
                visited: dict[int, list[int]] = {}
                for i, j in index.visit(query):
                    visited.setdefault(i, []).append(j)
                at += [n] * len(visited)
                rows += visited
                cells += visited.values()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at, pa.int64())), pa.array(rows, pa.int32()), pa.array(cells, pa.list_(pa.int32())),
                 batch.column("embedding").take(pa.array(at, pa.int64()))], names=["vec_id", "row", "cells", "embedding"])
    return run


def _search(size: int, k: int):
    """Rows sorted by block, the members of a block before its queries, as (query_id, vec_id, score)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, members, ids, cell = None, [], np.empty((0, 0)), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), np.diff(batch.column("cells").offsets.to_numpy()) > 0
            starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])]) if len(blocks) else []
            for a, b in zip(starts, [*starts[1:], len(blocks)]):
                part = batch.slice(a, b - a)
                if blocks[a] != block:
                    block, held, ids = blocks[a], [], ids[:0]
                if not asks[a]:
                    held.append(part.select(["vec_id", "cell", "embedding"]))
                    continue
                if held:
                    table = pa.Table.from_batches(held)
                    members, ids, cell = matrix(table.column("embedding")), table.column("vec_id").to_numpy(), table.column("cell").to_numpy()
                    held = []
                if not len(ids):
                    continue
                for at in range(0, part.num_rows, 256):
                    some = part.slice(at, 256)
                    visited = np.zeros((some.num_rows, size), bool)
                    lists = some.column("cells")
                    visited[np.repeat(np.arange(some.num_rows), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = True
                    own = some.column("vec_id").to_numpy()
                    found = list(best_of(matrix(some.column("embedding")), ids, own, members, visited[:, cell], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(own[[n for n, _, _ in found]], [len(f) for _, f, _ in found])),
                         pa.array(np.concatenate([f for _, f, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                        names=["query_id", "vec_id", "score"])
    return run


def top(found: DataFrame, key: str, k: int) -> DataFrame:
    """The k rows of each ``key`` with the highest score, numbered from 1; ties to smaller vec_id."""
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query, as far as the index finds them.

    Both tables have columns ``vec_id`` and ``embedding``; others are ignored.
    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to smaller
    ``vec_id``), ``vec_id`` and ``score``. Rows with the query's own id are no
    candidates. Rows without id, and vectors that are null, zero, hold null or
    non-finite components, or are not as long as most others, take no part. Of queries with equal
    ids, the smallest vector counts. Fewer than k candidates give fewer rows; empty tables give none.
    """
    spark = vectors.sparkSession
    known = usable_vectors(vectors)
    width = known.select(F.mode(F.size("embedding"), True)).first()[0]
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not width:
        return none
    known = known.where(F.size("embedding") == width)
    asked = usable_vectors(queries).where(F.size("embedding") == width).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    index = MultiIndex(matrix(sample.column("embedding")))
    indexed = stored(known.mapInArrow(_index(index), INDEXED), "indexed")
    for row, cell, n in indexed.groupBy("row", "cell").count().collect():
        index.counts[row, cell] = n

    trials = asked.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(TRIALS).toArrow()
    if not trials.num_rows:
        return none
    trial = matrix(trials.column("embedding"))
    answers = top(indexed.select("vec_id", "embedding").mapInArrow(
        _exact(trial, trials.column("vec_id").to_numpy(), k), "trial long, vec_id long, score double, embedding array<double>"), "trial", k).toArrow()
    near, whose = matrix(answers.column("embedding")), answers.column("trial").to_numpy()
    needed = sorted(n for t in np.unique(whose).tolist() for n in index.needed(trial[t], near[whose == t]))
    index.enough = max(k + 1, needed[min(len(needed) - 1, int(RECALL * len(needed)))] if needed else 0)

    sizes = indexed.groupBy("row").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    held = indexed.join(F.broadcast(sizes), "row").select(
        F.xxhash64("row", F.pmod(F.xxhash64("vec_id"), "blocks")).alias("block"), "vec_id", "cell",
        F.array().cast("array<int>").alias("cells"), "embedding")
    sent = (asked.mapInArrow(_routes(index), "vec_id long, row int, cells array<int>, embedding array<double>")
            .join(F.broadcast(sizes), "row").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(F.xxhash64("row", "part").alias("block"), "vec_id", F.lit(-1).alias("cell"), "cells", "embedding"))
    found = (held.union(sent).repartition("block").sortWithinPartitions("block", F.size("cells") > 0)
             .mapInArrow(_search(len(index.counts), k), "query_id long, vec_id long, score double"))
    return top(found, "query_id", k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
