"""As-of and low-latency enrichment on a scripted scenario for one customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import temporal

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
VERSIONS = [(0, 0), (500, 2), (1500, 3), (1600, 9), (2100, 10)]  # (event ms, arrival s)
TRADES = [(1, 1000, 1), (2, 1200, 4), (3, 1500, 5), (4, 1700, 6), (5, 1800, 7), (6, 2000, 8)]


def at(ms: int = 0, s: int = 0) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms, seconds=s)


def frames(spark):
    versions = spark.createDataFrame(
        [(i, at(ms), 0, f"Customer data @ {ms}", at(s=s)) for i, (ms, s) in enumerate(VERSIONS)],
        "version_id bigint, event_time timestamp, customer_id bigint, customer_info string, arrival_time timestamp",
    )
    trades = spark.createDataFrame(
        [(tid, at(ms), 0, f"trade-{tid}", at(s=s)) for tid, ms, s in TRADES]
        + [(7, at(900), 5, "trade-7", at(s=1))],
        "trade_id bigint, event_time timestamp, customer_id bigint, trade_info string, arrival_time timestamp",
    )
    return trades, versions


def info_by_trade(rows, final):
    return {r.trade_id: r.customer_info for r in rows if r.is_final == final}


def test_provisional_and_final_versions(spark):
    trades, versions = frames(spark)
    rows = temporal.low_latency_enrich(trades, versions).collect()
    assert len(rows) == 14
    assert info_by_trade(rows, False) == {
        1: "Customer data @ 0", 2: "Customer data @ 500", 3: "Customer data @ 1500",
        4: "Customer data @ 1500", 5: "Customer data @ 1500", 6: "Customer data @ 1500",
        7: temporal.NO_CUSTOMER_INFO,
    }
    assert info_by_trade(rows, True) == {
        1: "Customer data @ 500", 2: "Customer data @ 500", 3: "Customer data @ 1500",
        4: "Customer data @ 1600", 5: "Customer data @ 1600", 6: "Customer data @ 1600",
        7: temporal.NO_CUSTOMER_INFO,
    }


def test_only_changes_keeps_corrections(spark):
    trades, versions = frames(spark)
    rows = temporal.low_latency_enrich(trades, versions, only_changes=True).collect()
    assert sorted(r.trade_id for r in rows if r.is_final) == [1, 4, 5, 6]


def test_asof_over_many_ranges(spark, data_root, in_many_ranges):
    trades = spark.read.parquet(f"{data_root}/sf0.001/trades.parquet")
    versions = spark.read.parquet(f"{data_root}/sf0.001/customer_versions.parquet")
    small = in_many_ranges(lambda: temporal.asof_enrich(trades, versions))
    whole = temporal.asof_enrich(trades, versions).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, whole))


def test_snapshot_merge_is_idempotent_and_order_free(spark, data_root):
    versions = spark.read.parquet(f"{data_root}/sf0.001/customer_versions.parquet")
    a, b = versions.randomSplit([0.5, 0.5], seed=3)
    empty = temporal.latest_versions(versions.limit(0))
    once = temporal.merge_versions(temporal.merge_versions(empty, b), a)
    twice = temporal.merge_versions(once, a)
    full = temporal.latest_versions(versions)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, full.collect()))


def test_thousands_of_late_versions_take_as_many_jobs_as_ten(spark):
    """Made-up customer whose versions all arrive after the trade, but for the first."""

    def jobs(late):
        ids = spark.range(late + 1).withColumn("t", F.timestamp_seconds(F.lit(1_710_000_000) + F.col("id")))
        arrival = F.when(F.col("id") == 0, F.col("t")).otherwise(F.col("t") + F.expr("INTERVAL 9 DAYS"))
        versions = ids.select(F.col("id").alias("version_id"), F.col("t").alias("event_time"), F.lit(1).cast("long").alias("customer_id"),
                              F.col("id").cast("string").alias("customer_info"), arrival.alias("arrival_time"))
        now = F.timestamp_seconds(F.lit(1_710_100_000))
        trades = spark.range(1).select(F.col("id").alias("trade_id"), now.alias("event_time"), F.lit(1).cast("long").alias("customer_id"),
                                       F.lit("t").alias("trade_info"), now.alias("arrival_time"))
        group = f"late-{late}"
        spark.sparkContext.setJobGroup(group, group)
        rows = temporal.provisional_enrich(trades, versions).collect()
        spark.sparkContext.setJobGroup("other", "other")
        assert [r.version_id for r in rows] == [0]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(3000) <= jobs(10) + 2
