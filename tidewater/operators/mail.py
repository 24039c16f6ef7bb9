"""Mailing-list analytics: dedupe, monthly counts, reply graph, top senders and TF-IDF.

Input is a mail DataFrame with ``message_id, sent_at, sender, subject, body,
reply_to``.  Grouping uses partial (map-side) aggregation throughout, so a
sender or message id that holds a large share of the rows is combined before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import own_shuffle
from tidewater.functions.mail import mail_month, sender_address
from tidewater.functions.text import STOP_WORDS, terms
from tidewater.operators.components import connected_components

MAIL_COLUMNS = ["message_id", "sent_at", "sender", "subject", "body", "reply_to"]

# Bot senders of the mailing lists: the issue tracker and the git mirror ...
TRACKER_AND_GIT_BOTS = ("jira@example.org", "git@git.example.org")
# ... plus the no-reply robot, all excluded when ranking human members.
ALL_BOTS = (*TRACKER_AND_GIT_BOTS, "no-reply@example.org")


def dedupe_mails(mails: DataFrame) -> DataFrame:
    """One row per message id: the smallest row by sent_at, sender, subject, body, reply_to.

    Text compares by code point and nulls sort first, so the choice is
    deterministic and idempotent.  ``min`` over a struct combines map-side.
    """
    rest = [c for c in MAIL_COLUMNS if c != "message_id"]
    picked = mails.groupBy("message_id").agg(F.min(F.struct(*rest)).alias("m"))
    return picked.select("message_id", *[F.col(f"m.{c}").alias(c) for c in rest])


def with_month_and_address(mails: DataFrame) -> DataFrame:
    """Add ``month`` (UTC yyyy-MM) and ``address`` (the sender's address)."""
    return mails.withColumn("month", mail_month(F.col("sent_at"))).withColumn(
        "address", sender_address(F.col("sender"))
    )


def exclude_senders(mails: DataFrame, addresses: Sequence[str]) -> DataFrame:
    """Drop mail whose sender address is one of ``addresses`` (exact, case-sensitive)."""
    if "address" not in mails.columns:
        mails = with_month_and_address(mails)
    return mails.filter(~F.col("address").isin(*addresses)) if addresses else mails


def monthly_counts(mails: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Mails per (month, address); every row counts.  ``exclude`` drops addresses first."""
    tagged = exclude_senders(with_month_and_address(mails).select("month", "address"), exclude)
    return tagged.groupBy("month", "address").agg(F.count(F.lit(1)).alias("cnt"))


def top_senders(mails: DataFrame, k: int = 3, exclude: Sequence[str] = ALL_BOTS) -> DataFrame:
    """Per month, senders whose competition rank by count is at most ``k`` (ties kept).

    The rank filter is planned as a window group limit, which trims each
    month to its leading rows before the shuffle.
    """
    counts = monthly_counts(mails, exclude)
    w = Window.partitionBy("month").orderBy(F.col("cnt").desc())
    ranked = counts.withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= k).select("month", "address", "cnt", F.col("rank").cast("int"))


def member_of_the_month(mails: DataFrame, exclude: Sequence[str] = ALL_BOTS) -> DataFrame:
    """Per month, the human senders with the most mails, ties kept."""
    return top_senders(mails, 1, exclude).select("month", "address", "cnt")


def reply_graph(mails: DataFrame, exclude: Sequence[str] = TRACKER_AND_GIT_BOTS) -> DataFrame:
    """Count (reply row, parent row) pairs per (replier, author) address.

    Both sides are reduced to counts per (message id, address) before the join,
    so repeated ids multiply exactly without joining every repeated row.
    """
    tagged = with_month_and_address(mails)
    replies = (
        tagged.filter(F.col("reply_to").isNotNull() & ~F.col("address").isin(*exclude))
        .groupBy(F.col("reply_to").alias("parent_id"), F.col("address").alias("replier"))
        .agg(F.count(F.lit(1)).alias("n_replies"))
    )
    parents = (
        tagged.filter(~F.col("address").isin(*exclude))
        .groupBy(F.col("message_id").alias("parent_id"), F.col("address").alias("author"))
        .agg(F.count(F.lit(1)).alias("n_parents"))
    )
    pairs = replies.join(parents, "parent_id")
    return pairs.groupBy("replier", "author").agg(
        F.sum(F.col("n_replies") * F.col("n_parents")).cast("long").alias("cnt")
    )


def mail_threads(mails: DataFrame) -> DataFrame:
    """Discussion threads: message ids linked by replies, over any number of steps.

    ``thread_id`` is the smallest message id of the thread.  Replies to a mail that
    isn't there link nothing.  Counts distinct message ids and sender addresses,
    and gives the first and last time; repeated rows change nothing.
    """
    known = own_shuffle(mails.groupBy("message_id").agg(F.lit(1)), "message_id").select(F.col("message_id").alias("known"))
    replies = mails.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")).filter("b IS NOT NULL").distinct()
    threads = connected_components(replies.join(known, F.col("b") == F.col("known"), "left_semi"))
    tagged = with_month_and_address(mails).select("message_id", "address", "sent_at")
    joined = tagged.join(own_shuffle(threads, "node"), F.col("message_id") == F.col("node"), "left")
    return joined.groupBy(F.coalesce("component", "message_id").alias("thread_id")).agg(
        F.count_distinct("message_id").alias("mails"),
        F.count_distinct("address").alias("participants"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )


def mail_documents(mails: DataFrame) -> DataFrame:
    """Distinct mail rows: exact repeats count once, other rows sharing an id stay."""
    return mails.select(*MAIL_COLUMNS).dropDuplicates()


def corpus_size(docs: DataFrame) -> int:
    """Number of documents (distinct message ids), also those without terms."""
    return docs.select(F.countDistinct("message_id").alias("n")).first()["n"]


def term_frequency(docs: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """(message_id, word, tf): occurrences of each term in each document, bodies of one id pooled."""
    words = docs.select("message_id", F.explode(terms(F.col("body"), stop_words)).alias("word"))
    return words.groupBy("message_id", "word").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """(word, df): number of documents containing each term."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(mails: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Score each (message id, word) by tf * N / df, with no logarithm.

    Exact repeated rows count once; bodies of other rows sharing an id are
    pooled into one document.  N counts every document, also those without
    terms.  Term counts per document are formed before the shuffle on word.
    """
    docs = mail_documents(mails)
    n_docs = corpus_size(docs)
    tf = term_frequency(docs, stop_words)
    scored = tf.join(own_shuffle(document_frequency(tf), "word"), "word")
    return scored.select(
        "message_id",
        "word",
        "tf",
        (F.col("tf").cast("double") * F.lit(float(n_docs)) / F.col("df").cast("double")).alias("score"),
    )
