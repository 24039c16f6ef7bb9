"""Trade and customer jobs over ``trades`` and ``customer_versions``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import temporal
from tidewater.session import read_table

# The instant the customer snapshot job reports by default.
DEFAULT_AS_OF = dt.datetime(2024, 3, 7, 12, 0, 0, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "customer_versions")


def trade_asof_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the customer data valid when it happened."""
    trades, versions = _inputs(spark, data_dir)
    return temporal.asof_enrich(trades, versions).select(*temporal.ENRICHED_COLUMNS)


def low_latency_trade_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional and final enrichment of every trade."""
    trades, versions = _inputs(spark, data_dir)
    return temporal.low_latency_enrich(trades, versions)


def trade_enrichment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional enrichment of every trade plus a correction where the final answer differs."""
    trades, versions = _inputs(spark, data_dir)
    return temporal.low_latency_enrich(trades, versions, only_changes=True)


def customer_versions_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's data as valid at ``as_of``."""
    return temporal.latest_versions(read_table(spark, data_dir, "customer_versions"), as_of)


def customer_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-customer table after merging every version."""
    return temporal.latest_versions(read_table(spark, data_dir, "customer_versions"))


def customer_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """History table of customers: from when until when each version was valid."""
    return temporal.validity_periods(read_table(spark, data_dir, "customer_versions"))
