"""Mailing-list jobs over ``mail_records`` and ``mbox_archives``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import graph
from tidewater.operators import mail as ops
from tidewater.session import read_table
from tidewater.sources import mail_format


def mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_records").select(*ops.MAIL_COLUMNS)


def mail_records_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic record per message id."""
    return ops.dedupe_mails(mail_records(spark, data_dir))


def monthly_mail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails per month and sender address, bots included."""
    return ops.monthly_counts(mail_records(spark, data_dir))


def member_of_the_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the human senders with the most mails."""
    return ops.member_of_the_month(mail_records(spark, data_dir))


def top_senders_per_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per month, the k most active human senders with competition ranks."""
    return ops.top_senders(mail_records(spark, data_dir), k)


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply counts between sender addresses, tracker and git bots excluded."""
    return ops.reply_graph(mail_records(spark, data_dir))


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discussion threads with their size, people, first and last mail."""
    return ops.mail_threads(mail_records(spark, data_dir))


def mail_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * N / df for every (message, word)."""
    return ops.tf_idf(mail_records(spark, data_dir))


def mail_reply_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Weighted PageRank of members over the reply graph, weights being reply counts."""
    edges = ops.reply_graph(mail_records(spark, data_dir)).selectExpr(
        "replier AS src", "author AS dst", "CAST(cnt AS DOUBLE) AS weight"
    )
    return graph.weighted_pagerank(edges, rounds)


def mail_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail records in the delimited text format, rows holding a delimiter left out."""
    return mail_format.export_records(mail_records(spark, data_dir))


def mbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per message id parsed from the mbox archives."""
    return mail_format.ingest_mbox(read_table(spark, data_dir, "mbox_archives"))


def mbox_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails of the mbox archives whose envelope date cannot be read (archive, position, reason)."""
    return mail_format.mbox_quarantine(read_table(spark, data_dir, "mbox_archives"))


def mbox_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mbox archive: mails found, stored, repeated and unusable."""
    return mail_format.archive_report(read_table(spark, data_dir, "mbox_archives"))
