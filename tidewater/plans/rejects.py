"""What the exports and parsers of several jobs reject, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.text import rejected_integer_lines
from tidewater.plans.mail import mail_records
from tidewater.session import read_table
from tidewater.sources.mail_format import rejected_records
from tidewater.sources.ride_log import parse_ride_lines, quarantine


def dead_letter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected ride messages, integer lines and mail records (source, record_id, content, reason).

    ``content`` is the rejected text unchanged, so that a row can be mended and sent again.
    """
    messages = read_table(spark, data_dir, "ride_lines").select("line", F.struct("line_id", "line").alias("message"))
    rides = quarantine(parse_ride_lines(messages, id_col="message")).select(
        F.lit("ride_message").alias("source"), F.col("line_id.line_id").cast("string").alias("record_id"),
        F.col("line_id.line").alias("content"), "reason",
    )
    integers = rejected_integer_lines(read_table(spark, data_dir, "text_lines")).select(
        F.lit("integer_line"), F.col("line_id").cast("string"), "line", "error"
    )
    mails = rejected_records(mail_records(spark, data_dir)).select(F.lit("mail_record"), "message_id", "record", "reason")
    return rides.union(integers).union(mails)
