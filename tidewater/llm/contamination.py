"""Benchmark decontamination: find and remove passages of test items in training texts.

Every window of ten words of an item is hashed.  The hashes go to all executors,
each text's windows are looked up there, and only those found are compared word
by word.  Texts are cut into pieces that overlap by a window, so that a window
can be compared where it was found, without reading or moving its text again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, write_through

WINDOW = 10
# Letters, digits and everything beyond ASCII make up words.  The other characters are
# listed one by one: the regex engine finds those in a table but tries ranges in turn.
NO_WORD = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
WORD = f"[^{NO_WORD}]+"
# Positions at which windows start in one piece of a text.
PIECE = 256
# So many hashes, of about 30 bytes each, are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 4_000_000


def _words(text: str | Column) -> Column:
    """Words with A-Z in lower case; null has none."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _window_hash() -> Column:
    """Hash of the ``length`` words from ``start``.  Outside of a lambda function it is compiled."""
    return F.xxhash64(F.slice("words", F.col("start") + 1, F.col("length"))).alias("code")


def _window_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("window")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The different windows of all items, with the items that hold each.

    An item of fewer words is one window; one without words has none.  Returns
    ``code``, ``length``, ``window`` and ``items``, the distinct ids as sorted text.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("words")).filter("size(words) > 0")
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    found = sized.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    return found.groupBy(_window_hash(), "length", _window_text()).agg(F.array_sort(F.collect_set("item")).alias("items"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All occurrences of benchmark windows: ``doc_id``, ``text_key``, ``start``, ``length``, ``items``.

    Words are counted from 0.  ``text_key`` is a hash of the text, which tells rows
    with a repeated or missing doc_id apart; rows alike in both give each occurrence
    once for each row.
    """
    known = write_through(benchmark_windows(benchmark, window))
    # Items shorter than a window add lengths; there are at most as many as a window has words.
    sizes = known.groupBy("length").count().collect()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("all"))
    firsts = F.when(F.size("all") > 0, F.sequence(F.lit(0), F.size("all") - 1, F.lit(PIECE)))
    cut = F.transform(firsts, lambda i: F.struct(i.alias("first"), F.slice("all", i + 1, F.lit(PIECE + window - 1)).alias("words")))
    looked_up = (
        texts.select("doc_id", "text_key", F.inline(cut))
        .select("*", F.explode(F.sequence(F.lit(0), F.least(F.size("words"), F.lit(PIECE)) - 1)).alias("start"))
        .select("*", F.explode(F.array(*(F.lit(row.length) for row in sizes)).cast("array<int>")).alias("length"))
        .filter(F.col("start") + F.col("length") <= F.size("words"))
        .withColumn("code", _window_hash())
    )
    codes = known.select("code").distinct()
    if sum(row["count"] for row in sizes) <= MOST_BROADCAST:
        codes = F.broadcast(codes)
    met = looked_up.join(codes, "code", "left_semi").select(
        "doc_id", "text_key", (F.col("first") + F.col("start")).alias("start"), "length", "code", _window_text()
    )
    return met.join(known, ["code", "length", "window"]).select("doc_id", "text_key", "start", "length", "items")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every document which of its words belong to benchmark windows, and of which items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns of ``docs`` stay.  Adds or replaces ``n_words``, ``hits`` (the
    numbers of the words inside a window, from 0) and ``items`` (their ids as sorted
    text).  Texts without words, null ones too, have no hits.  Rows alike in doc_id
    and text are marked alike.
    """
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    found = find_benchmark_passages(docs, benchmark, window).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.array_distinct(covered)).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    rows = docs.select(F.struct("*").alias("row"), F.regexp_count("text", F.lit(WORD)).alias("n_words"), F.xxhash64("text").alias("key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(found, same, "left").select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_words", "hits", "items")),
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contamination(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = WINDOW) -> DataFrame:
    """Cut benchmark passages out of the texts, or leave out every document that holds one.

    A word goes with the punctuation and space behind it.  Returns the columns of
    ``docs``; documents without a hit are unchanged.
    """
    marked = mark_contamination(docs.select(F.struct("*").alias("row"), "doc_id", "text"), benchmark, window)
    if whole_documents:
        return marked.filter("size(hits) = 0").select("row.*")
    words = F.regexp_extract_all("text", F.lit(f"(?:\\A[{NO_WORD}]+)?{WORD}[{NO_WORD}]*"), F.lit(0))
    split = marked.withColumn("words", F.when(F.size("hits") > 0, words))
    kept = F.array_except(F.sequence(F.lit(0), F.size("words") - 1), F.col("hits"))
    text = F.when(F.col("words").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("words", i)), ""))
    return split.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the ``documents`` occurs in the items of ``benchmark``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
