"""Vectors in blocks, the form in which tasks compare them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable_rows(embeddings: DataFrame) -> DataFrame:
    """The rows with a ``vec_id`` and a vector that isn't null or zero and has no null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per ``vec_id`` of the ``comparable_rows``, with ``dim`` and ``embedding``.

    Of rows with one vec_id, the largest vector counts.
    """
    return (
        comparable_rows(embeddings).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        .select("vec_id", F.size("embedding").alias("dim"), "embedding")
    )


def in_blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Vectors dealt by hash into blocks of about ``size``: rows (dim, block, rows) and the number of blocks."""
    count = -(-vectors.count() // size)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count))).cast("int")
    rows = F.collect_list(F.struct("vec_id", "embedding")).alias("rows")
    return vectors.groupBy("dim", block.alias("block")).agg(rows), max(1, count)


def block_arrays(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors, in double precision, of one block."""
    ids, vectors = rows.values.field(0).to_numpy(), rows.values.field(1).flatten().to_numpy().astype(np.float64)
    return ids, vectors.reshape(len(ids), -1)
