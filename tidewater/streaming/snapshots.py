"""A table with each customer's newest version that a stream keeps up to date bucket by bucket.

``<root>/data/version=<batch>/bucket=<bucket>`` holds the customers of one hash
bucket as merged by a batch.  ``<root>/manifest/version=<batch>`` says for every
bucket which batch merged it last.  So a batch rewrites only the buckets that it
has customers for, and its manifest, written last, makes them valid all at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.temporal import latest_versions, merge_versions

BUCKETS = 256
ROWS = "customer_id bigint, version_id bigint, event_time timestamp, customer_info string, bucket int"
MANIFEST = "bucket int, batch bigint, buckets int"


def _manifest(spark: SparkSession, root: str, before: int | None) -> list[Row]:
    """One row per filled bucket of the newest manifest (below ``before`` when given)."""
    try:
        manifests = spark.read.schema(f"{MANIFEST}, version bigint").parquet(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    if before is not None:
        manifests = manifests.filter(F.col("version") < before)
    newest = manifests.agg(F.max("version")).first()[0]
    return manifests.filter(F.col("version") == newest).drop("version").distinct().collect()


def _rows_of(spark: SparkSession, root: str, held: list[Row]) -> DataFrame:
    """The customers in the given buckets; a replayed batch has written them more than once."""
    folders = [f"{root}/data/version={r.batch}/bucket={r.bucket}" for r in held]
    return spark.read.schema(ROWS).option("basePath", f"{root}/data").parquet(*folders).drop("version", "bucket")


def merge_batch(batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of customer versions into the table.

    The number of buckets is fixed by the first batch.  A replay starts from the
    manifest before its batch again, so it adds nothing but equal rows.
    """
    spark = batch.sparkSession
    held = _manifest(spark, root, batch_id)
    buckets = held[0].buckets if held else buckets
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int").alias("bucket")
    newest = latest_versions(batch).persist()
    try:
        touched = {r.bucket for r in newest.select(bucket).distinct().collect()}
        if not touched:
            return
        old = [r for r in held if r.bucket in touched]
        merged = merge_versions(_rows_of(spark, root, old), newest) if old else newest
        merged.select("*", bucket).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{root}/data/version={batch_id}")
    finally:
        newest.unpersist()
    rows = [(r.bucket, r.batch, buckets) for r in held if r.bucket not in touched] + [(b, batch_id, buckets) for b in sorted(touched)]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest/version={batch_id}")


def previous_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The table as of the newest batch (below ``before`` when given), or None when there is none."""
    held = _manifest(spark, root, before)
    return latest_versions(_rows_of(spark, root, held)) if held else None
