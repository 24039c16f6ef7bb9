"""Groups of nearly equal embeddings from int8 products with proven error bounds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vectors import block_arrays, in_blocks, usable_vectors
from tidewater.operators.components import connected_components
from tidewater.session import cut_lineage, read_table

TILE = 4096
ROWS_AT_ONCE = 512


class Quantized:
    """Unit vectors as 8-bit integers times a scale, with the exact length of each rounding error."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.unit = vectors / np.abs(vectors).max(1, keepdims=True)
        self.unit /= np.linalg.norm(self.unit, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(1) / 127
        codes = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - codes * self.scale[:, None], axis=1)
        # Sums of products of int8 values are exact in float32 up to 2**24.
        self.codes = codes.astype(np.float32 if vectors.shape[1] * 127**2 < 1 << 24 else np.float64)


def linked_pairs(a: Quantized, b: Quantized, rows: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``a``, row of ``b``) with cosine of at least ``threshold``.

    The integer product differs from the cosine by at most e + (1 + e) * f, where
    e and f are the two rounding errors.  Pairs that this leaves open are
    computed again in double precision.
    """
    near = (a.codes[rows] @ b.codes.T) * (a.scale[rows, None] * b.scale)
    bound = a.error[rows, None] + (1 + a.error[rows, None]) * b.error + 1e-9
    i, j = np.nonzero(near + bound >= threshold)
    open_ = np.flatnonzero(near[i, j] - bound[i, j] < threshold)
    keep = np.ones(len(i), bool)
    for some in np.array_split(open_, len(open_) // 100_000 + 1):
        keep[some] = np.einsum("ij,ij->i", a.unit[rows][i[some]], b.unit[j[some]]) >= threshold
    return i[keep] + rows.start, j[keep]


def _roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that links (i, j) reach from each of ``n`` positions."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], least)
        np.minimum.at(new, root[j], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    Returns one row per vec_id: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id that links reach) and ``kept``
    (whether it is its own component_id).  Vectors that ``usable_vectors`` leaves
    out link with nothing, and only vectors of one length are compared.  Rows with
    a null vec_id are left out.

    All tiles meet each other, so the work grows with the square of the number of
    vectors.  A pair of tiles reports counts and a spanning forest, never its pairs.
    """
    tiles, count = in_blocks(usable_vectors(embeddings), TILE)
    partner = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    meetings = (
        tiles.withColumn("partner", partner)
        .groupBy("dim", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"))
        .agg(F.collect_list("rows").alias("tiles"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = [x == y for x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            for same, pair in zip(alone, batch.column("tiles")):
                if len(pair) == 1 and not same:
                    continue
                ids, sides = zip(*((k, Quantized(v)) for k, v in (block_arrays(pair.values.slice(n, 1)[0]) for n in range(len(pair)))))
                a, b, shift = sides[0], sides[-1], 0 if same else len(ids[0])
                names = ids[0] if same else np.concatenate(ids)
                for start in range(0, len(ids[0]), ROWS_AT_ONCE):
                    i, j = linked_pairs(a, b, slice(start, start + ROWS_AT_ONCE), threshold)
                    if same:
                        i, j = i[i != j], j[i != j]
                    links = np.bincount(i, minlength=len(names))
                    if not same:
                        links += np.bincount(j + shift, minlength=len(names))
                    root = _roots(i, j + shift, len(names))
                    some = np.flatnonzero((links > 0) | (root != np.arange(len(names))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[some]), pa.array(links[some]), pa.array(names[root[some]])], ["vec_id", "links", "root"]
                    )

    found = cut_lineage(
        meetings.mapInArrow(compare, "vec_id long, links long, root long")
        .groupBy("vec_id", "root").agg(F.sum("links").alias("links"))
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    every = embeddings.filter("vec_id IS NOT NULL").select("vec_id").distinct()
    component = F.coalesce("component", "vec_id")
    return (
        every.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal vectors of the ``embeddings`` table."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
