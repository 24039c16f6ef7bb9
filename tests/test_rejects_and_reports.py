"""Rejected rows, load reports and fleet reports on small made-up inputs, with results worked out by hand."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from rows import RIDE_SCHEMA, ts, utc
from tidewater.operators import graph, rides, temporal
from tidewater.plans import rejects
from tidewater.sinks.search_index import check_reply
from tidewater.sources import mail_format, ride_log, text_files

GOOD = "-1@x.org  Mon Jan  5 10:00:00 2015\nFrom: a@x.org\nSubject: s\nMessage-ID: <{}>\n\nhi\n"


def test_archive_report_counts_every_mail_once(spark):
    repeated_subject = GOOD.format("m3").replace("Subject: s", "Subject: a #|# b\nSubject: ok")
    archives = spark.createDataFrame(
        [
            ("a", "x\nFrom list" + GOOD.format("m1") + "From list" + GOOD.format("m2") + "From list-9@x.org no date\n"),
            ("b", "From list" + GOOD.format("m1") + "From list" + repeated_subject),
            ("c", "no mail"),
        ],
        "archive string, content string",
    )
    report = sorted(map(tuple, mail_format.archive_report(archives, "list").collect()))
    assert report == [("a", 3, 2, 0, 1), ("b", 2, 0, 1, 1), ("c", 0, 0, 0, 0)]
    assert [tuple(r) for r in mail_format.mbox_quarantine(archives, "list").collect()] == [("a", 3, "unreadable date")]
    assert mail_format.ingest_mbox(archives, "list").count() == 2


def test_rejected_and_accepted_rows_are_the_input(spark, data_root):
    from tidewater.plans import mail, rides as ride_jobs, text

    folder = f"{data_root}/odd"
    counts = {r.source: r["count"] for r in rejects.dead_letter_store(spark, folder).groupBy("source").count().collect()}
    for source, table, job in [
        ("ride_message", "ride_lines", ride_jobs.ride_log_parse),
        ("integer_line", "text_lines", text.integer_lines_export),
        ("mail_record", "mail_records", mail.mail_records_export),
    ]:
        total = spark.read.parquet(f"{folder}/{table}.parquet").count()
        assert counts.get(source, 0) + job(spark, folder).count() == total
    assert rejects.dead_letter_store(spark, folder).filter("content IS NULL OR reason IS NULL OR reason = ''").count() == 0


def test_rides_under_way_and_overdue(spark):
    never = ts("1970-01-01 00:00:00")
    inside = (-73.9, 40.7, -73.9, 40.7)

    def ride(n, start, end, passengers=None):
        began = ts(f"2024-03-04 {start}")
        rows = [(n, True, began, never, *inside, passengers)]
        return rows + [(n, False, began, ts(f"2024-03-04 {end}"), *inside, passengers)] if end else rows

    log = ride(1, "10:00:00", "10:10:00", 2) * 2 + ride(2, "10:04:59", "10:05:01") + ride(3, "10:05:00", "10:05:00", 9)
    log += ride(4, "09:00:00", None) + ride(5, "10:01:00", "12:30:00", 1)[:1] + ride(6, "10:31:00", None)
    df = spark.createDataFrame(log + [(7, False, ts("2024-03-04 12:20:00"), ts("2024-03-04 12:30:00"), 0.0, 0.0, 0.0, 0.0, 1)], RIDE_SCHEMA)
    under_way = {utc(r.instant).strftime("%H:%M"): (r.rides, r.passengers) for r in rides.rides_in_progress(df).collect()}
    assert under_way == {"10:00": (1, 2), "10:05": (2, 2)}
    overdue = {r.ride_id: utc(r.due_time).strftime("%H:%M") for r in rides.overdue_rides(df).collect()}
    assert overdue == {4: "11:00", 5: "12:01"}


def test_validity_periods_join_up(spark, in_many_ranges):
    t = [ts(f"2024-03-04 10:0{i}:00") for i in range(3)]
    versions = spark.createDataFrame(
        [(1, t[0], 7, "a"), (2, t[0], 7, None), (3, t[2], 7, "c"), (4, t[1], 7, "c"), (5, t[1], 8, "x")],
        "version_id bigint, event_time timestamp, customer_id bigint, customer_info string",
    )
    got = {r.version_id: (utc(r.valid_from), r.valid_to and utc(r.valid_to), r.customer_info) for r in in_many_ranges(lambda: temporal.validity_periods(versions))}
    assert got == {2: (t[0], t[1], None), 4: (t[1], t[2], "c"), 3: (t[2], None, "c"), 5: (t[1], None, "x")}


def test_edges_of_a_large_source_are_split(spark):
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        src = F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        edges = spark.range(0, 200_000, 1, 8).select(src.alias("src"), F.sha2(F.col("id").cast("string"), 256).alias("dst"), F.lit(1.0).alias("weight"))
        split = graph.normalize_edges(edges)
        split.collect()
        assert "skew=true" in split._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_refused_documents_raise():
    check_reply({"errors": False, "items": [{"index": {"_id": "1"}}]})
    with pytest.raises(RuntimeError, match="1 documents refused"):
        check_reply({"errors": True, "items": [{"index": {"_id": "1"}}, {"index": {"_id": "2", "error": {"type": "full"}}}]})


def test_exported_ride_lines_read_back(spark, data_root, scratch_dir):
    rides = spark.read.parquet(f"{data_root}/odd/ride_events.parquet")
    ride_log.write_ride_lines(rides, os.path.join(scratch_dir, "log"))
    lines = text_files.read_numbered_lines(spark, os.path.join(scratch_dir, "log")).withColumnRenamed("line_no", "line_id")
    back = ride_log.parse_ride_lines(lines)
    assert back.filter("error IS NOT NULL").count() == 0
    cut = rides.withColumns({c: F.date_trunc("second", c) for c in ("start_time", "end_time")})
    as_text = lambda df: sorted(str(tuple(r)) for r in df.select(rides.columns).collect())
    assert as_text(back) == as_text(cut)
