"""Nearest vectors by an inverted multi-index.

Both halves of a vector are quantised on their own, so k centroids for each
half make k x k cells.  A query visits cells in the order of the summed
distances of its halves to the cells' centroids, taken from a heap, until the
cells hold enough entries; those are then ranked by their exact distance.

How many entries are enough is measured: for a bounded set of trial vectors
the true neighbours are found among all rows, and the number is set so that
the visits would have reached ``TARGET`` of them.  Codebooks are fitted on a
bounded sample; every row is indexed.  Cells' sizes are the only thing that is
gathered, at most 256 x 256 numbers.

Entries and visits meet in blocks of bounded size: a full group of cells is
cut into parts of entries and parts of visits, and each pair of parts is one
task's work.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read, saved

SAMPLE_ROWS = 20_000    # vectors that the codebooks are fitted on
TRIALS = 200            # vectors whose true neighbours set the number of entries to rank
TARGET = 0.98
MOST_CENTROIDS = 256
PART_ENTRIES, PART_VISITS = 20_000, 5_000


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def centroids(points: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """k-means from distinct random points; empty clusters keep their centroid."""
    points = points[np.random.default_rng(seed).permutation(len(points))]
    found = np.unique(points, axis=0)
    found = found[np.random.default_rng(seed).permutation(len(found))[:k]].copy()
    for _ in range(rounds):
        own = squared_distances(points, found).argmin(1)
        size = np.bincount(own, minlength=len(found))
        total = np.stack([np.bincount(own, column, len(found)) for column in points.T], 1)
        found[size > 0] = total[size > 0] / size[size > 0, None]
    return found


class MultiIndex:
    """Codebooks of both halves, and the number of entries in each cell."""

    def __init__(self, sample: np.ndarray, k: int) -> None:
        self.half = sample.shape[1] // 2
        self.books = [centroids(sample[:, : self.half], k, 1), centroids(sample[:, self.half:], k, 2)]
        self.sizes = np.zeros((len(self.books[0]), len(self.books[1])), np.int64)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (squared_distances(vectors[:, : self.half], self.books[0]),
                squared_distances(vectors[:, self.half:], self.books[1]))

    def visits(self, one: np.ndarray, two: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
        """Filled cells by summed distance, until they hold ``enough`` entries."""
        order_one, order_two = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        heap, held = [(one[order_one[0]] + two[order_two[0]], 0, 0)], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(order_one[i]), int(order_two[j])
            if self.sizes[cell]:
                held += int(self.sizes[cell])
                yield cell
            if j + 1 < len(two):
                heapq.heappush(heap, (one[order_one[i]] + two[order_two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[order_one[i + 1]] + two[order_two[0]], i + 1, 0))


def nearest(queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, entry_ids: np.ndarray,
            k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, rows and exact distances of its k nearest other entries, ties to smaller ids."""
    rough, found = squared_distances(queries, entries), []
    for q, query_id in enumerate(query_ids):
        row = rough[q]
        row[entry_ids == query_id] = np.inf
        if len(row) > k:
            near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1] * (1 + 1e-9) + 1e-9)
        else:
            near = np.arange(len(row))
        near = near[np.isfinite(row[near])]
        exact = np.sqrt(((entries[near] - queries[q]) ** 2).sum(1))
        best = np.lexsort((entry_ids[near], exact))[:k]
        found.append((q, near[best], exact[best]))
    return found


def _assign(index: MultiIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = index.distances(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(one.argmin(1).astype(np.int32)),
                 pa.array(two.argmin(1).astype(np.int32))], ["vec_id", "vector", "one", "two"])
    return run


def _true_neighbours(ids: np.ndarray, vectors: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("vec_id").to_numpy()
            rows = [(q, int(r), d) for q, near, exact in nearest(vectors, ids, matrix(batch.column("vector")), own, k)
                    for r, d in zip(near, exact)]
            at = pa.array([r for _, r, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([q for q, _, _ in rows], pa.int64()), *(batch.column(c).take(at) for c in
                                                                  ("vec_id", "one", "two")),
                 pa.array([d for _, _, d in rows], pa.float64())], ["query_id", "vec_id", "one", "two", "score"])
    return run


def _visit(index: MultiIndex, enough: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = index.distances(matrix(batch.column("vector")))
            rows = []
            for q in range(len(batch)):
                cells: dict[int, list[int]] = {}
                for i, j in index.visits(one[q], two[q], enough):
                    cells.setdefault(i, []).append(j)
                rows += [(q, i, js) for i, js in cells.items()]
            at = pa.array([q for q, _, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(at), batch.column("vector").take(at),
                 pa.array([i for _, i, _ in rows], pa.int32()), pa.array([js for _, _, js in rows], pa.list_(pa.int32()))],
                ["query_id", "vector", "one", "cells"])
    return run


def _rank(k: int):
    def run(entries: pa.Table, visits: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(entries) and len(visits):
            ids, vectors, two = entries["vec_id"].to_numpy(), matrix(entries["vector"]), entries["two"].to_numpy()
            query_ids, queries = visits["query_id"].to_numpy(), matrix(visits["vector"])
            cells = visits["cells"].combine_chunks()
            cell, query = cells.flatten().to_numpy(), np.repeat(np.arange(len(visits)), np.diff(cells.offsets))
            best: dict[int, list[tuple[float, int]]] = {}
            for j in np.unique(cell):
                own, asked = np.flatnonzero(two == j), query[cell == j]
                for q, near, exact in nearest(queries[asked], query_ids[asked], vectors[own], ids[own], k) if len(own) else ():
                    best.setdefault(int(asked[q]), []).extend(zip(exact.tolist(), ids[own][near].tolist()))
            out = [(int(query_ids[q]), i, d) for q, found in best.items() for d, i in heapq.nsmallest(k, found)]
        return pa.table({"query_id": pa.array([o[0] for o in out], pa.int64()),
                         "vec_id": pa.array([o[1] for o in out], pa.int64()),
                         "score": pa.array([o[2] for o in out], pa.float64())})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest other rows of every row for which ``is_query`` holds.

    ``vectors`` has vec_id and vector.  Score is the Euclidean distance in
    double precision; ties go to the smaller vec_id.  Null and zero vectors,
    those with null or non-finite components, and those whose length is not
    the most frequent one take no part.  A query with fewer candidates gets
    them all; with none, or without rows, it gets no row.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>")
                          .alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, n = rows.filter(F.size("vector") == lengths["length"]), lengths["count"]

    def drawn(seed: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        draw = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) / (1 << 30) <= wanted / n
        sample = rows.filter(draw).select("vec_id", "vector").toArrow().sort_by("vec_id")
        return sample["vec_id"].to_numpy(), matrix(sample["vector"])

    ids, sample = drawn(1, SAMPLE_ROWS)
    if not len(ids):
        ids, sample = drawn(1, n)
    index = MultiIndex(sample, int(np.clip(n ** 0.5 / 8, 4, MOST_CENTROIDS)))
    entries = saved(rows.select("vec_id", "vector").mapInArrow(
        _assign(index), "vec_id long, vector array<double>, one int, two int"), "multi-index")
    for cell in entries.groupBy("one", "two").count().toLocalIterator():
        index.sizes[cell.one, cell.two] = cell["count"]

    trial_ids, trials = drawn(2, TRIALS)
    enough = n
    if len(trial_ids):
        true = _best(entries.mapInArrow(_true_neighbours(np.asarray(trial_ids), trials, k),
                                        "query_id long, vec_id long, one int, two int, score double"), k).toPandas()
        one, two = index.distances(trials)
        needed = []
        for q, own in true.groupby("query_id"):
            held, reached = 0, {}
            for cell in index.visits(one[q], two[q], n):
                held += index.sizes[cell]
                reached[cell] = held
            needed += [reached[cell] for cell in zip(own.one, own.two)]
        enough = int(np.quantile(needed, TARGET)) if needed else n

    visits = saved(rows.filter("is_query").select("vec_id", "vector").mapInArrow(
        _visit(index, enough), "query_id long, vector array<double>, one int, cells array<int>"), "index-visits")
    asked = visits.groupBy("one").agg(F.ceil(F.count("*") / PART_VISITS).cast("int").alias("visit_parts"))
    filled = entries.groupBy("one").agg(F.ceil(F.count("*") / PART_ENTRIES).cast("int").alias("entry_parts"))
    parts = asked.join(filled, "one")
    left = entries.join(parts, "one").select(
        "one", F.expr("pmod(xxhash64(vec_id), entry_parts)").alias("e"),
        F.explode(F.expr("sequence(0L, visit_parts - 1L)")).alias("v"), "vec_id", "vector", "two")
    right = visits.join(parts, "one").select(
        "one", F.explode(F.expr("sequence(0L, entry_parts - 1L)")).alias("e"),
        F.expr("pmod(xxhash64(query_id), visit_parts)").alias("v"), "query_id", "vector", "cells")
    found = left.groupBy("one", "e", "v").cogroup(right.groupBy("one", "e", "v")).applyInArrow(
        _rank(k), "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth one."""
    vectors = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
