"""Mail sources: mbox archives and the delimited record format.

Delimited format: the six fields ``message_id, sent_at, sender, subject, body,
reply_to`` joined by ``#|#``, each record followed by ``##//##``; the time as
``yyyy-MM-dd-HH:mm:ss`` UTC; a missing field as the four letters ``null``.

mbox archives are split wherever the envelope marker, ``From `` and a prefix such
as ``dev-return``, occurs, even mid-line.  The envelope line ends with the send time
``Www Mmm d HH:mm:ss yyyy``; header lines run up to the first empty line and
the body starts there.  A body line ending in ``=`` is joined to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import evaluate_once
from tidewater.functions.times import parse_utc, utc_format
from tidewater.operators.mail import MAIL_COLUMNS
from tidewater.session import write_through
from tidewater.sources.text_files import read_numbered_lines

FIELD_DELIMITER = "#|#"
RECORD_DELIMITER = "##//##"
RECORD_TIME_FORMAT = "yyyy-MM-dd-HH:mm:ss"
NULL_TEXT = "null"
MAIL_PREFIX = "dev-return"
# Header prefixes matched case-insensitively at the start of a header line.
HEADER_PREFIXES = {"sender": "from: ", "subject": "subject: ", "message_id": "message-id: ", "reply_to": "in-reply-to: "}
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _holds_delimiter(c: Column) -> Column:
    return F.coalesce(c.contains(FIELD_DELIMITER) | c.contains(RECORD_DELIMITER), F.lit(False))


def record_text(mails: DataFrame) -> Column:
    """The delimited text of each mail, record delimiter included."""
    fields = [
        F.col("message_id"),
        utc_format(F.col("sent_at"), RECORD_TIME_FORMAT),
        F.col("sender"),
        F.col("subject"),
        F.col("body"),
        F.col("reply_to"),
    ]
    return F.concat(F.concat_ws(FIELD_DELIMITER, *[F.coalesce(f, F.lit(NULL_TEXT)) for f in fields]), F.lit(RECORD_DELIMITER))


def exportable(mails: DataFrame) -> Column:
    """True for mails whose fields hold no delimiter."""
    bad = F.lit(False)
    for c in MAIL_COLUMNS:
        if c != "sent_at":
            bad = bad | _holds_delimiter(F.col(c))
    return ~bad


def export_records(mails: DataFrame) -> DataFrame:
    """(message_id, record) for every mail that can be written without ambiguity."""
    return mails.filter(exportable(mails)).select("message_id", record_text(mails).alias("record"))


def rejected_records(mails: DataFrame) -> DataFrame:
    """(message_id, record, reason) for the mails that ``export_records`` leaves out."""
    reason = F.lit("a field holds a delimiter").alias("reason")
    return mails.filter(~exportable(mails)).select("message_id", record_text(mails).alias("record"), reason)


def write_mails(mails: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write mails in the delimited format as a text folder (records end with ``##//##``)."""
    ok = mails.filter(exportable(mails))
    text = F.concat_ws(
        FIELD_DELIMITER,
        *[
            F.coalesce(f, F.lit(NULL_TEXT))
            for f in [
                F.col("message_id"), utc_format(F.col("sent_at"), RECORD_TIME_FORMAT), F.col("sender"),
                F.col("subject"), F.col("body"), F.col("reply_to"),
            ]
        ],
    )
    ok.select(text.alias("value")).write.mode(mode).option("lineSep", RECORD_DELIMITER).text(path)


def parse_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Split delimited record text (without the record delimiter) into mail columns."""
    f = F.split(F.col(value_col), "#\\|#", -1)

    def field(i: int) -> Column:
        v = F.get(f, i)
        return F.when(v != NULL_TEXT, v)

    return records.filter(F.size(f) == 6).select(
        field(0).alias("message_id"),
        parse_utc(F.get(f, 1), RECORD_TIME_FORMAT).alias("sent_at"),
        field(2).alias("sender"),
        field(3).alias("subject"),
        field(4).alias("body"),
        field(5).alias("reply_to"),
    )


def malformed_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """(record, reason) for the record texts that ``parse_records`` leaves out."""
    n = F.size(F.split(F.col(value_col), "#\\|#", -1))
    reason = F.concat(F.lit("expected 6 fields, found "), n.cast("string")).alias("reason")
    return records.filter(n != 6).select(F.col(value_col).alias("record"), reason)


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """The record texts (``value``) of a folder of delimited mail, for ``parse_records`` and ``malformed_records``."""
    return spark.read.option("lineSep", RECORD_DELIMITER).text(path).filter(F.col("value") != "")


def read_mails(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of delimited mail records with a fixed schema; see ``malformed_records`` for what it leaves out."""
    return parse_records(read_record_texts(spark, path))


def _header(headers: Column, prefix: str) -> Column:
    n = len(prefix)
    matching = F.filter(headers, lambda line: F.lower(F.substring(line, 1, n)) == prefix)
    last = F.element_at(matching, -1)
    return F.when(F.size(matching) > 0, F.substring(last, n + 1, 1 << 30))


def split_mbox(archives: DataFrame, prefix: str = MAIL_PREFIX) -> DataFrame:
    """Split archives into raw mails: (archive, position, text) for every envelope marker, marker included."""
    marker = f"From {prefix}"
    pieces = F.posexplode(F.split("content", f"\\Q{marker}\\E", -1)).alias("position", "text")
    return archives.select("archive", pieces).filter("position > 0").withColumn("text", F.concat(F.lit(marker), "text"))


def read_mbox(spark: SparkSession, path: str, prefix: str = MAIL_PREFIX) -> DataFrame:
    """Raw mails of mbox files as ``split_mbox`` gives them, ``archive`` being the file name.

    Spark splits the files at the envelope markers, so one large archive is read by
    many tasks.
    """
    marker = f"From {prefix}"
    pieces = read_numbered_lines(spark, path, separator=marker).filter("line_no > 1")
    return pieces.select(
        F.col("file_name").alias("archive"), (F.col("line_no") - 1).alias("position"), F.concat(F.lit(marker), "line").alias("text")
    )


def parse_mbox_mails(raw: DataFrame) -> DataFrame:
    """Parse raw mails into mail columns plus ``error``, the reason a mail is unusable (null when usable).

    Trailing empty lines are dropped first.  The send time comes from the
    last 24 characters of the envelope line with whitespace runs collapsed;
    the weekday must be a day name and is otherwise ignored.
    """
    text = F.regexp_replace(F.col("text"), "\\n+\\z", "")
    lines = F.split(text, "\\n", -1)
    with_lines = evaluate_once(raw.select("archive", "position", lines.alias("lines")))
    first = F.get(F.col("lines"), 0)
    date_text = F.regexp_replace(F.substring(first, -24, 24), "\\s+", " ")
    weekday = F.substring_index(F.trim(date_text), " ", 1)
    rest = F.expr("substring(trim(date_text), length(substring_index(trim(date_text), ' ', 1)) + 2)")
    parsed_time = F.when(weekday.isin(*WEEKDAYS), parse_utc(F.col("_rest"), "MMM d HH:mm:ss yyyy"))
    blank = F.array_position(F.col("lines"), "")
    headers = F.when(blank > 0, F.slice(F.col("lines"), 1, F.greatest(blank - 1, F.lit(0)))).otherwise(F.col("lines"))
    body_lines = F.when(blank > 0, F.slice(F.col("lines"), F.greatest(blank, F.lit(1)), F.size("lines") - blank + 1))
    body = F.array_join(
        F.transform(
            body_lines,
            lambda line: F.when(line.endswith("="), F.substring(line, 1, F.length(line) - 1)).otherwise(
                F.concat(line, F.lit("\n"))
            ),
        ),
        "",
    )
    matched = F.filter(headers, lambda line: F.lower(line).rlike(r"\A(" + "|".join(HEADER_PREFIXES.values()) + ")"))
    staged = with_lines.select(
        "archive", "position", "lines", F.length(first).alias("first_len"), date_text.alias("date_text")
    ).withColumn("_rest", rest)
    out = evaluate_once(staged.select(
        "archive",
        "position",
        F.col("first_len"),
        parsed_time.alias("sent_at"),
        *[_header(headers, p).alias(name) for name, p in HEADER_PREFIXES.items()],
        body.alias("body"),
        (F.exists(matched, _holds_delimiter) | _holds_delimiter(body)).alias("holds_delimiter"),
    ))
    error = (
        F.when(F.col("first_len") < 24, F.lit("envelope line too short"))
        .when(F.col("sent_at").isNull(), F.lit("unreadable date"))
        .when(F.col("message_id").isNull(), F.lit("no message id"))
        .when(F.col("sender").isNull(), F.lit("no sender"))
        .when(F.col("subject").isNull(), F.lit("no subject"))
        .when(F.col("body").isNull(), F.lit("no body"))
        .when(F.col("holds_delimiter"), F.lit("delimiter in a field"))
    )
    return out.withColumn("error", error).drop("first_len", "holds_delimiter")


def ingest_mbox(archives: DataFrame, prefix: str = MAIL_PREFIX) -> DataFrame:
    """One record per message id from a table of mbox archives: its first usable mail by archive and position."""
    return first_mails(split_mbox(archives, prefix))


def first_mails(raw: DataFrame) -> DataFrame:
    """One record per message id of raw mails; ``min`` over (archive, position, ...) picks the first copy map-side."""
    parsed = parse_mbox_mails(raw).filter(F.col("error").isNull())
    rest = ["sent_at", "sender", "subject", "body", "reply_to"]
    first = parsed.groupBy("message_id").agg(F.min(F.struct("archive", "position", *rest)).alias("m"))
    return first.select("message_id", *[F.col(f"m.{c}").alias(c) for c in rest])


def mbox_quarantine(archives: DataFrame, prefix: str = MAIL_PREFIX) -> DataFrame:
    """Mails whose envelope date cannot be read: (archive, position, reason)."""
    parsed = parse_mbox_mails(split_mbox(archives, prefix))
    return parsed.filter(F.col("error") == "unreadable date").select("archive", "position", F.col("error").alias("reason"))


def archive_report(archives: DataFrame, prefix: str = MAIL_PREFIX) -> DataFrame:
    """Per archive of a table the mails found, stored by ``ingest_mbox``, repeated and unusable; archives without mail too."""
    return report_mails(split_mbox(archives, prefix), archives)


def report_mails(raw: DataFrame, archives: DataFrame) -> DataFrame:
    """The same for raw mails, with a row for each ``archive`` of ``archives``.

    Parsed mails are written once, without their texts, as two counts need them.
    """
    mails = write_through(parse_mbox_mails(raw).select("archive", "position", "message_id", "error"))
    found = mails.groupBy("archive").agg(F.count("*").alias("mails"), F.count("error").alias("unusable"))
    first = mails.filter("error IS NULL").groupBy("message_id").agg(F.min(F.struct("archive", "position"))["archive"].alias("archive"))
    stored = first.groupBy("archive").agg(F.count("*").alias("stored"))
    report = archives.select("archive").distinct().join(found, "archive", "left").join(stored, "archive", "left").fillna(0)
    return report.select("archive", "mails", "stored", (F.col("mails") - F.col("stored") - F.col("unusable")).alias("repeated"), "unusable")
