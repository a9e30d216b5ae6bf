"""Nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by its own small
set of centroids (Babenko and Lempitsky, "The inverted multi-index", CVPR
2012). A pair of centroids names a cell. A query visits cells in the order of
the summed nearness of both halves, drawn from a heap, until it has seen a
given share of all vectors, and the vectors of these cells are ranked by their
exact inner product.

The share is measured, not guessed: a few hundred queries are first held
against all vectors, and the share is set so that their true neighbours would
have been visited in at least ``recall`` of the cases.

Each vector is stored once, on a shelf of neighbouring cells. A query is sent
only to shelves with a cell that it visits. A cell that holds very many vectors,
such as copies of one, is spread over several shelves. A task keeps the vectors
of one shelf and reads the queries past them, however many there are.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from canvass.llm.common import read_table, share_of
from canvass.sources.storage import stage

# Centroids of each half: 16 at least, and so many that a cell holds about CELL_VECTORS.
CENTROIDS = 16
CELL_VECTORS = 4_000
# Vectors from which centroids are learned, and queries from which the visited share is measured.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 200
RECALL = 0.97
# Most vectors of a shelf, and the number of shelves over which a small table is spread.
SHELF_VECTORS = 32_000
SHELVES = 16
QUERIES_AT_ONCE = 256


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    draw = np.random.default_rng(3)
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(0)
    return centres


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    held: np.ndarray | None = None  # vectors in each cell
    share: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, k: int = CENTROIDS) -> MultiIndex:
        half = (sample.shape[1] + 1) // 2
        return cls(_centroids(sample[:, :half], k), _centroids(sample[:, half:], k))

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        a, b = ((x @ c.T - 0.5 * (c**2).sum(1)).argmax(1) for x, c in ((vectors[:, :half], self.first), (vectors[:, half:], self.second)))
        return a * len(self.second) + b

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Cells by falling sum of the query's inner products with their two centroids."""
        half = self.first.shape[1]
        far_a, far_b = -(self.first @ query[:half]), -(self.second @ query[half:])
        by_a, by_b = np.argsort(far_a, kind="stable").tolist(), np.argsort(far_b, kind="stable").tolist()
        far_a, far_b = far_a.tolist(), far_b.tolist()
        heap = [(far_a[by_a[0]] + far_b[by_b[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield by_a[i] * len(by_b) + by_b[j]
            if j + 1 < len(by_b):
                heapq.heappush(heap, (far_a[by_a[i]] + far_b[by_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(by_a):
                heapq.heappush(heap, (far_a[by_a[i + 1]] + far_b[by_b[0]], i + 1, 0))

    def visited(self, query: np.ndarray, at_least: int) -> np.ndarray:
        """Which cells a query visits: enough for its share of all vectors, and for ``at_least`` of them."""
        seen, enough = 0, max(at_least, self.share * self.held.sum())
        mask = np.zeros(self.cells, bool)
        for cell in self.visit(query):
            if seen >= enough:
                break
            mask[cell] = True
            seen += self.held[cell]
        return mask

    def shelves(self, size: int) -> list[tuple[int, int]]:
        """Cells of each shelf, as (first, one after the last), with about ``size`` vectors each.

        A cell with more than that gets several shelves of its own.
        """
        shelves, first, filled = [], 0, 0
        for cell, held in enumerate(self.held.astype(int).tolist()):
            if filled and filled + held > size:
                shelves.append((first, cell))
                first, filled = cell, 0
            filled += held
            if filled > size:
                shelves += [(first, cell + 1)] * -(-filled // size)
                first, filled = cell + 1, 0
        return shelves if first == self.cells else [*shelves, (first, self.cells)]


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, allowed=None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best other vectors, ties to the smaller id: (query's place, their places, scores).

    ``allowed`` has the cells of the vectors and, for each query, the visited cells; only vectors there are scored.
    """
    places = np.arange(len(vectors))
    if allowed is not None:
        cells, visited = allowed
        places = np.argsort(cells, kind="stable")
        vectors, ids = vectors[places], ids[places]
        held, starts = np.unique(cells[places], return_index=True)
        ends = [*starts[1:], len(vectors)]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        block = slice(start, start + QUERIES_AT_ONCE)
        if allowed is None:
            near = queries[block] @ vectors.T
        else:
            near = np.full((len(queries[block]), len(vectors)), -np.inf)
            for cell, first, end in zip(held, starts, ends, strict=True):
                asking = np.flatnonzero(visited[block][:, cell])
                near[asking, first:end] = queries[block][asking] @ vectors[first:end].T
        near[query_ids[block][:, None] == ids[None, :]] = -np.inf
        for i, row in enumerate(near):
            # Products of one matrix may differ in the last digits for equal vectors: take all
            # that are near the k-th, then score each pair in the same way.
            bar = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            found = np.flatnonzero((row >= bar - 1e-9 * (1 + abs(bar))) if np.isfinite(bar) else np.isfinite(row))
            scores = (vectors[found] * queries[start + i]).sum(axis=1)
            order = np.lexsort((ids[found], -scores))[:k]
            yield start + i, places[found[order]], scores[order]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` with vectors as doubles, without those that are NULL, zero, or not finite throughout.

    Vectors of another length than most are left out too, since no inner product exists.
    Of rows that repeat a vec_id the one with the smallest vector counts.
    """
    v = F.col("v")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & v.isNotNull())
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists(v, lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))


def _fitted(rows: DataFrame, is_query: Column, k: int, recall: float) -> MultiIndex | None:
    total = rows.count()
    if not total:
        return None
    sample = rows.where(share_of(F.col("vec_id"), 17) < SAMPLE_VECTORS / total).select("v").toPandas()
    if not len(sample):
        sample = rows.select("v").limit(1).toPandas()
    index = MultiIndex.fit(np.stack(sample["v"]), max(CENTROIDS, round((total / CELL_VECTORS) ** 0.5)))

    @F.pandas_udf(IntegerType())
    def cell_of(v: pd.Series) -> pd.Series:
        return pd.Series(index.cell(np.stack(v)) if len(v) else [], dtype="int32")

    counts = rows.select(cell_of("v").alias("cell")).groupBy("cell").count().collect()
    index.held = np.bincount([r["cell"] for r in counts], [r["count"] for r in counts], index.cells)
    queries = rows.where(is_query)
    asked = queries.where(share_of(F.col("vec_id"), 19) < SAMPLE_QUERIES / max(1, queries.count())).toPandas()
    if not len(asked):
        return index
    q, q_ids = np.stack(asked["v"]), asked["vec_id"].to_numpy()

    def truth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"])
                cells = index.cell(x)
                for i, found, scores in _best(q, q_ids, x, batch["vec_id"].to_numpy(), k):
                    yield pd.DataFrame({"q": i, "cell": cells[found], "score": scores})

    best = Window.partitionBy("q").orderBy(F.desc("score"))
    nearest = rows.mapInPandas(truth, "q long, cell long, score double").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    needed = []
    order = {i: list(index.visit(x)) for i, x in enumerate(q)}
    for i, cells in nearest.groupBy("q").agg(F.collect_list("cell")).collect():
        before = np.concatenate([[0], np.cumsum(index.held[order[i]])])
        place = {cell: n for n, cell in enumerate(order[i])}
        needed += [before[place[c]] for c in cells]
    if needed:
        # A query goes on until it has seen more than what lies before the cell of the neighbour.
        index.share = min(1.0, (np.quantile(needed, recall, method="higher") + 1) / total)
    return index


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the nearest ``k`` vectors found, the query's own row aside.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among them by ``vec_id``. Nearness is the inner product in double
    precision, ties go to the smaller vec_id. NULL, zero and non-finite vectors
    take no part, and a repeated vec_id counts once. With ``k`` or fewer
    candidates all are returned.
    """
    rows = stage(usable_vectors(vectors), "vectors")
    index = _fitted(rows, is_query, k, recall)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shelves = index.shelves(1 + min(SHELF_VECTORS, int(index.held.sum()) // SHELVES))
    first_shelf = np.array([bisect_left(shelves, cell, key=lambda shelf: shelf[1] - 1) for cell in range(index.cells)])
    alike = Counter(shelves)
    spread = np.array([alike[shelves[shelf]] for shelf in first_shelf], np.uint64)

    @F.pandas_udf(IntegerType())
    def shelf_of(vec_id: pd.Series, v: pd.Series) -> pd.Series:
        if not len(v):
            return pd.Series([], dtype="int32")
        cells = index.cell(np.stack(v))
        place = pd.util.hash_array(vec_id.to_numpy()) % spread[cells]
        return pd.Series(first_shelf[cells] + place.astype(int)).astype("int32")

    @F.pandas_udf(ArrayType(BinaryType()))
    def visited(v: pd.Series) -> pd.Series:
        """For each shelf the visited ones among its cells, or NULL if there are none."""
        masks = (index.visited(x, k + 1) for x in v)
        return pd.Series([[np.packbits(m[a:b]).tobytes() if m[a:b].any() else None for a, b in shelves] for m in masks], dtype=object)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shelf, parts, stored = None, [], None
        for batch in batches:
            for number, rows in batch.groupby("shelf", sort=False):
                if number != shelf:
                    shelf, parts, stored = number, [], None
                is_stored = rows["cells"].isna()
                if is_stored.any():
                    parts.append((np.stack(rows["v"][is_stored]), rows["vec_id"][is_stored].to_numpy()))
                asked = rows[~is_stored]
                if not len(asked) or not parts:
                    continue
                first, end = shelves[shelf]
                if stored is None:
                    x, ids = map(np.concatenate, zip(*parts, strict=True))
                    stored = x, ids, index.cell(x) - first
                x, ids, cells = stored
                masks = np.unpackbits(np.stack([np.frombuffer(m, np.uint8) for m in asked["cells"]]), axis=1, count=end - first).astype(bool)
                q_ids = asked["vec_id"].to_numpy()
                found = [(np.full(len(at), q_ids[i]), ids[at], scores) for i, at, scores in _best(np.stack(asked["v"]), q_ids, x, ids, k, (cells, masks))]
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    stored = rows.select(shelf_of("vec_id", "v").alias("shelf"), "vec_id", "v", F.lit(None).cast("binary").alias("cells"))
    asked = rows.where(is_query).select(F.posexplode(visited("v")).alias("shelf", "cells"), "vec_id", "v").where(F.col("cells").isNotNull())
    # On each shelf the vectors come first, then the queries.
    placed = stored.unionByName(asked).repartition("shelf").sortWithinPartitions("shelf", F.col("cells").isNotNull())
    near = placed.mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
