"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.vectors import comparable_rows
from tidewater.session import read_table

# A shard has at least so many vectors, if there are as many.
SHARD = 1 << 14
# Components of the queries that a task holds at once: 64 MB in single precision.
QUERY_VALUES = 1 << 24
# A block of queries times a leaf of vectors should fit in a core's cache.
QUERIES_AT_ONCE = 2048
LEAF = 512
PAIRS_AT_ONCE = 1 << 15
# Vectors of a shard that give each query a first limit.
SAMPLE = 4096


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, in double precision, of the rows of ``a`` to those of ``b``, one by one."""
    return np.sqrt(np.square(np.subtract(a, b, dtype=np.float64)).sum(-1))


class VantageTree:
    """Halves vectors by their distance to a vantage point, again and again.

    A node is (number of the vantage point, largest distance in the inner half,
    smallest distance in the outer half, inner node, outer node).  Vectors lie in
    the order of the leaves, and a leaf is a slice of them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.points, self.order = [], []
        self.root = self._build(vectors, np.arange(len(ids)), 0)
        order = np.concatenate(self.order)
        self.ids, self.vectors = ids[order], vectors[order]

    def _build(self, vectors: np.ndarray, places: np.ndarray, start: int) -> tuple | slice:
        if len(places) <= LEAF:
            self.order.append(places)
            return slice(start, start + len(places))
        point, number, half = vectors[places[0]], len(self.points), len(places) // 2
        self.points.append(point)
        parts = np.array_split(places, len(places) // PAIRS_AT_ONCE + 1)
        away = np.concatenate([distances(vectors[part], point) for part in parts])
        by_distance = np.argpartition(away, half)
        inner, outer = by_distance[:half], by_distance[half:]
        sides = self._build(vectors, places[inner], start), self._build(vectors, places[outer], start + half)
        return number, away[inner].max(), away[outer].min(), *sides

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest other vectors of each query; missing ones are infinitely far."""
        sizes, lengths = (np.sqrt(np.einsum("ij,ij->i", x, x, dtype=np.float64)) for x in (self.vectors, queries))
        # Squares of very long or short vectors don't fit in single precision.
        fits = min(sizes.min(), lengths.min()) > 1e-15 and max(sizes.max(), lengths.max()) < 1e15
        kind = np.float32 if fits else np.float64
        # The product of a row of these with (-2 * query, 1) is the squared distance less the query's own square.
        self.sides = np.column_stack((self.vectors, np.square(sizes))).astype(kind)
        self.factor = factor
        points = np.array(self.points, np.float64).reshape(-1, queries.shape[1])
        results = []
        for start in range(0, len(ids), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            self.asked, self.queries, self.squares = ids[some], queries[some], np.square(lengths[some])
            self.probes = np.column_stack((-2 * self.queries, np.ones(len(self.asked)))).astype(kind)
            self.slack = (queries.shape[1] + 8) * np.finfo(kind).eps * np.square(lengths[some] + sizes.max())
            squares = self.squares[:, None] + np.square(points).sum(1) - 2 * (self.queries.astype(np.float64) @ points.T)
            self.ranges = np.sqrt(np.maximum(squares, 0))
            self.blur = 1e-6 * (lengths[some] + sizes.max())
            self.away = np.full((len(self.asked), k), np.inf)
            self.found = np.full((len(self.asked), k), np.iinfo(np.int64).max)
            self.limit, self.met, self.n_met = np.full(len(self.asked), np.inf), [], 0
            everyone = np.arange(len(self.asked))
            self._lower_limit(slice(None, None, len(self.ids) // SAMPLE + 1), everyone)
            self._visit_own(self.root, everyone)
            self._visit(self.root, everyone)
            self._keep_nearest()
            results.append((self.away, self.found))
        return tuple(np.concatenate(x) for x in zip(*results))

    def _lower_limit(self, places: slice, active: np.ndarray) -> None:
        """The k-th nearest of some vectors limits the squared distance of the k-th nearest of all."""
        rough, k = self.probes[active] @ self.sides[places].T, self.away.shape[1]
        if rough.shape[1] > k:  # one more than k, as a query may meet itself
            limit = np.partition(rough, k, axis=1)[:, k] + self.squares[active] + self.slack[active]
            self.limit[active] = np.minimum(self.limit[active], limit)

    def _visit_own(self, node: tuple | slice, active: np.ndarray) -> None:
        """Lower each query's limit by the leaf on its side of all vantage points."""
        if not len(active):
            return
        if isinstance(node, slice):
            self._lower_limit(node, active)
            return
        number, within, _, inner, outer = node
        inside = self.ranges[active, number] <= within
        self._visit_own(inner, active[inside])
        self._visit_own(outer, active[~inside])

    def _visit(self, node: tuple | slice, active: np.ndarray) -> None:
        """Each query meets the leaves where the triangle inequality allows a vector within its limit."""
        if not len(active):
            return
        if isinstance(node, slice):
            self._meet(node, active)
            return
        number, within, beyond, inner, outer = node
        away = self.ranges[active, number]
        for gap, side in ((away - within, inner), (beyond - away, outer)):
            reach = np.sqrt(np.maximum(self.limit[active], 0)) * self.factor + self.blur[active]
            self._visit(side, active[gap <= reach])

    def _meet(self, leaf: slice, active: np.ndarray) -> None:
        """Note the pairs that may be within the limit, by a matrix product."""
        rough = self.probes[active] @ self.sides[leaf].T
        limit = self.limit[active] - self.squares[active] + self.slack[active]
        near = rough <= limit.astype(rough.dtype)[:, None]
        some = np.flatnonzero(near.any(1))
        who, where = np.divmod(np.flatnonzero(near[some]), near.shape[1])
        for start in range(0, len(who), PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            self.met.append((active[some[who[part]]], where[part] + leaf.start))
            self.n_met += len(who[part])
            if self.n_met >= PAIRS_AT_ONCE:
                self._keep_nearest()

    def _keep_nearest(self) -> None:
        """Add the noted pairs to the nearest vectors, by exact distance, and lower the limits."""
        if not self.met:
            return
        who, where = (np.concatenate(x) for x in zip(*self.met))
        self.met, self.n_met = [], 0
        away, ids = distances(self.queries[who], self.vectors[where]), self.ids[where]
        last, last_id = self.away[who, -1], self.found[who, -1]
        nearer = (ids != self.asked[who]) & ((away < last) | ((away == last) & (ids < last_id)))
        who, away, ids = who[nearer], away[nearer], ids[nearer]
        changed, k = np.unique(who), self.away.shape[1]
        who = np.concatenate((np.repeat(changed, k), who))
        away, ids = np.concatenate((self.away[changed].ravel(), away)), np.concatenate((self.found[changed].ravel(), ids))
        order = np.lexsort((ids, away, who))
        best = order[np.searchsorted(who[order], changed)[:, None] + np.arange(k)]
        self.away[changed], self.found[changed] = away[best], ids[best]
        self.limit[changed] = np.minimum(self.limit[changed], np.square(self.away[changed, -1]))


def _by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The ids and the vectors of each length."""
    lengths, found = pc.list_value_length(rows["embedding"]), {}
    for length in pc.unique(lengths).to_pylist():
        some = rows.filter(pc.equal(lengths, length))
        values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in some["embedding"].chunks]
        found[length] = some["vec_id"].to_numpy(), np.concatenate(values).reshape(-1, length)
    return found


def in_tiles(queries: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Rows (tile, is_query, vec_id, embedding): every group of queries meets every shard of the vectors in one tile.

    Shards are as large as the groups, up to what a task can hold, so that moving
    the queries to all shards takes no more rows than the vectors have.
    """
    asked = queries.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    groups = max(1, -(-(asked[1] or 0) // QUERY_VALUES))
    shards = max(1, -(-embeddings.count() // max(SHARD, asked[0] // groups)))

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        own, others = (groups, shards) if is_query else (shards, groups)
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        group, shard = (mine, F.col("other")) if is_query else (F.col("other"), mine)
        return comparable_rows(rows).select("vec_id", "embedding", other).select(
            (group * shards + shard).cast("long").alias("tile"), F.lit(is_query).alias("is_query"), "vec_id", "embedding"
        )

    # Equal ids meet in one tile, so that rows move only once.
    return (
        dealt(queries, True).union(dealt(embeddings, False)).repartition("tile")
        .groupBy("tile", "is_query", "vec_id").agg(F.max("embedding").alias("embedding"))
    )


def nearest_vectors(queries: DataFrame, embeddings: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance;
    ties go to the smaller vec_id.  A query's own vec_id is no candidate.  Both
    tables have ``vec_id`` and ``embedding``; only ``comparable_rows`` take part,
    of rows with one vec_id the largest vector counts, and only vectors of one
    length are compared.  A side of a tree is skipped when it is farther away than
    ``factor`` times the k-th distance so far: 1 gives exact results, less is
    faster and may miss some.
    """

    def search(tile: pa.Table) -> pa.Table:
        asked, vectors = (_by_length(tile.filter(side)) for side in (tile["is_query"], pc.invert(tile["is_query"])))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for length in asked.keys() & vectors.keys():
            ids, rows = asked[length]
            away, near = VantageTree(*vectors[length]).nearest(ids, rows, k, factor)
            real = np.isfinite(away)
            found.append((np.broadcast_to(ids[:, None], away.shape)[real], near[real], away[real]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = in_tiles(queries, embeddings).groupBy("tile").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of the ``embeddings`` table."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings.filter("vec_id % 100 = 0"), embeddings)
