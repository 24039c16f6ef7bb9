"""mbox parsing against a plain-Python reading of the same rules, over whole archives."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from rows import utc
from tidewater.sources import mail_format

DELIMITERS = ("#|#", "##//##")
PREFIXES = {"sender": "from: ", "subject": "subject: ", "message_id": "message-id: ", "reply_to": "in-reply-to: "}
MONTHS = {m: i for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"], 1)}
DAYS = {"Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"}


def parse_date(first: str):
    text = re.sub(r"\s+", " ", first[-24:]).strip()
    parts = text.split(" ")
    if len(parts) != 5 or parts[0] not in DAYS or parts[1] not in MONTHS:
        return None
    try:
        h, m, s = (int(x) for x in parts[3].split(":"))
        return dt.datetime(int(parts[4]), MONTHS[parts[1]], int(parts[2]), h, m, s, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def parse_mail(text: str):
    text = text.rstrip("\n")
    lines = text.split("\n")
    if len(lines[0]) < 24:
        return None
    sent = parse_date(lines[0])
    blank = lines.index("") if "" in lines else None
    headers = lines if blank is None else lines[:blank]
    found = {}
    for line in headers:
        for name, prefix in PREFIXES.items():
            if line[: len(prefix)].lower() == prefix:
                if any(d in line for d in DELIMITERS):
                    return None
                found[name] = line[len(prefix):]
    body = None
    if blank is not None:
        body = "".join(line[:-1] if line.endswith("=") else line + "\n" for line in lines[blank:])
    mail = dict(found, sent_at=sent, body=body)
    for name in ("message_id", "sent_at", "sender", "subject", "body"):
        if mail.get(name) is None:
            return None
    for name in ("sender", "subject", "message_id", "reply_to", "body"):
        if mail.get(name) is not None and any(d in mail[name] for d in DELIMITERS):
            return None
    mail.setdefault("reply_to", None)
    return mail


def reference(archives):
    first = {}
    for archive, content in sorted(archives):
        for position, text in enumerate(content.split("From dev-return")):
            if position == 0:
                continue
            mail = parse_mail(text)
            if mail is not None and mail["message_id"] not in first:
                first[mail["message_id"]] = mail
    return first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mbox_ingest_matches_plain_python(spark, data_root, folder):
    archives_df = spark.read.parquet(os.path.join(data_root, folder, "mbox_archives.parquet"))
    archives = [(r.archive, r.content) for r in archives_df.collect()]
    expected = reference(archives)
    got = {r.message_id: r for r in mail_format.ingest_mbox(archives_df).collect()}
    assert set(got) == set(expected)
    for mid, mail in expected.items():
        row = got[mid]
        assert (row.sender, row.subject, row.body, row.reply_to) == (
            mail["sender"], mail["subject"], mail["body"], mail["reply_to"]
        ), mid
        assert utc(row.sent_at) == mail["sent_at"], mid
