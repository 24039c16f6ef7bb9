"""mbox files split over many tasks give the same mails as a table of archives."""

from __future__ import annotations

import os

import pytest

from tidewater.sources import mail_format


@pytest.fixture
def small_blocks(spark):
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_files_equal_table(spark, data_root, scratch_dir, small_blocks):
    archives = spark.read.parquet(f"{data_root}/sf0.001/mbox_archives.parquet").select("archive", "content")
    rows = [(r.archive.replace("/", "_"), r.content) for r in archives.collect()]
    rows += [("all-in-one", "text before the first mail\n" + "".join(c for _, c in rows)), ("no-mail", "nothing\n"), ("empty", "")]
    for name, content in rows:
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            file.write(content)
    table = spark.createDataFrame(rows, "archive string, content string")
    assert spark.read.text(os.path.join(scratch_dir, "all-in-one")).rdd.getNumPartitions() > 5
    from_files, from_table = mail_format.read_mbox(spark, scratch_dir), mail_format.split_mbox(table)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    assert sorted(map(tuple, mail_format.first_mails(from_files).drop("reply_to").collect())) == sorted(
        map(tuple, mail_format.ingest_mbox(table).drop("reply_to").collect())
    )
    assert sorted(map(tuple, mail_format.report_mails(from_files, table).collect())) == sorted(map(tuple, mail_format.archive_report(table).collect()))


def test_malformed_records_are_returned(spark, scratch_dir):
    good = "#|#".join(["id", "2023-01-02-03:04:05", "a", "b", "c", "null"])
    records = spark.createDataFrame([(good,), ("one#|#two",)], "value string")
    assert [r.message_id for r in mail_format.parse_records(records).collect()] == ["id"]
    assert [tuple(r) for r in mail_format.malformed_records(records).collect()] == [("one#|#two", "expected 6 fields, found 2")]
