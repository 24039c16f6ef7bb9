"""Mail parsing, export and analytics on hand-made mails (all addresses and texts are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import utc
from tidewater.operators import mail as ops
from tidewater.sources import mail_format

MBOX = (
    "preamble that is dropped\n"
    "From dev-return-1@example.org  Mon Jan  5 10:00:00 2015\n"
    "From: Ann <ann@example.org>\n"
    "SUBJECT: Hello\n"
    "Message-ID: <m1@example.org>\n"
    "\n"
    "wrap=\n"
    "ped\n"
    "\n\n"
    "From dev-return-2@example.org  Tue Jan  6 11:00:00 2015\n"
    "from: Bob <bob@example.org>\n"
    "subject: first\n"
    "subject: Re: Hello\n"
    "message-id: <m2@example.org>\n"
    "In-Reply-To: <m1@example.org>\n"
    "\n"
    "thanks\n"
    "From dev-return-3@example.org  Tue Jan  6 12:00:00 2015\n"
    "From: Eve <eve@example.org>\n"
    "Message-ID: <m3@example.org>\n"
    "\n"
    "no subject here\n"
    "From dev-return-4@example.org  Tue Jan  6 13:00:00 2015\n"
    "From: Eve <eve@example.org>\n"
    "Subject: empty body\n"
    "Message-ID: <m4@example.org>\n"
    "\n"
    "From dev-return-5@example.org  Tue Jan  6 14:00:00 2015\n"
    "From: Eve <eve@example.org>\n"
    "Subject: delimiter\n"
    "Message-ID: <m5@example.org>\n"
    "\n"
    "a #|# b\n"
    "From dev-return-6@example.org  no date\n"
    "From: Eve <eve@example.org>\n"
)


def test_mbox_parses_like_the_delimited_record(spark):
    archives = spark.createDataFrame([("a/2015-01.mbox", MBOX)], "archive string, content string")
    mails = {r.message_id: r for r in mail_format.ingest_mbox(archives).collect()}
    assert set(mails) == {"<m1@example.org>", "<m2@example.org>"}
    m1 = mails["<m1@example.org>"]
    assert m1.body == "\nwrapped\n"
    assert m1.reply_to is None
    assert utc(m1.sent_at) == dt.datetime(2015, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    assert mails["<m2@example.org>"].subject == "Re: Hello"
    assert mails["<m2@example.org>"].reply_to == "<m1@example.org>"
    one = spark.createDataFrame(
        [m1], "message_id string, sent_at timestamp, sender string, subject string, body string, reply_to string"
    )
    record = mail_format.export_records(one).collect()[0].record
    assert record == "<m1@example.org>#|#2015-01-05-10:00:00#|#Ann <ann@example.org>#|#Hello#|#\nwrapped\n#|#null##//##"


def test_records_round_trip_through_text(spark, scratch_dir, data_root):
    mails = spark.read.parquet(f"{data_root}/sf0.001/mail_records.parquet")
    path = f"{scratch_dir}/mails"
    mail_format.write_mails(mails, path)
    back = mail_format.read_mails(spark, path)
    expected = mails.filter(mail_format.exportable(mails))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_tf_idf_small_case(spark):
    docs = spark.createDataFrame(
        [("m1", "Spark spark, the stream stream"), ("m2", "stream join"), ("m3", "42")], "message_id string, body string"
    ).select(
        "message_id", F.current_timestamp().alias("sent_at"), F.lit("x").alias("sender"),
        F.lit("s").alias("subject"), "body", F.lit(None).cast("string").alias("reply_to"),
    )
    got = {(r.message_id, r.word): r.score for r in ops.tf_idf(docs).collect()}
    assert got == {("m1", "spark"): 3.0, ("m1", "stream"): 3.0, ("m2", "stream"): 1.5, ("m2", "join"): 3.0}


def test_addresses_months_and_bots(spark):
    rows = [
        ("<1>", dt.datetime(2023, 1, 31, 23, 59, tzinfo=dt.timezone.utc), "Ann <ann@x.org>", None),
        ("<2>", dt.datetime(2023, 2, 1, 0, 0, tzinfo=dt.timezone.utc), '"Doe, Jo" <jo@x.org>', "<1>"),
        ("<3>", dt.datetime(2023, 2, 1, 0, 1, tzinfo=dt.timezone.utc), "bare@x.org>", "<1>"),
        ("<4>", dt.datetime(2023, 2, 1, 0, 2, tzinfo=dt.timezone.utc), "Bot <jira@example.org>", "<1>"),
        ("<5>", dt.datetime(2023, 2, 1, 0, 3, tzinfo=dt.timezone.utc), "<ann@x.org>", "<5>"),
    ]
    mails = spark.createDataFrame(
        [(i, t, s, "subj", "body", r) for i, t, s, r in rows],
        "message_id string, sent_at timestamp, sender string, subject string, body string, reply_to string",
    )
    counts = {(r.month, r.address): r.cnt for r in ops.monthly_counts(mails).collect()}
    assert counts == {
        ("2023-01", "ann@x.org"): 1, ("2023-02", "jo@x.org"): 1, ("2023-02", "bare@x.org>"): 1,
        ("2023-02", "jira@example.org"): 1, ("2023-02", "ann@x.org"): 1,
    }
    replies = {(r.replier, r.author): r.cnt for r in ops.reply_graph(mails).collect()}
    assert replies == {("jo@x.org", "ann@x.org"): 1, ("bare@x.org>", "ann@x.org"): 1, ("ann@x.org", "ann@x.org"): 1}
    top = {(r.month, r.address) for r in ops.member_of_the_month(mails).collect()}
    assert top == {("2023-01", "ann@x.org"), ("2023-02", "jo@x.org"), ("2023-02", "bare@x.org>"), ("2023-02", "ann@x.org")}
