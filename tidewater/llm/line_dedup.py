"""Removal of repeated and nearly repeated lines by a segment-partition edit join.

Of two lines within k edits of each other, the first half or the last half has
at most k / 2 edits.  Cut into one segment more than that, one of them is whole
and has moved by no more places than there are segments between it and the
line's end.  Each line is indexed by a few windows in the segments at its two
ends.  Their places are chosen so that any such move puts a window of one line
onto a window of the other.
Of the lines that meet there, only those with like lengths and sketches are
compared in full.  Lines with a common opening or ending, such as log entries,
all meet, but their sketches differ.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, isqrt
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bitmaps import mostly_wanted, with_bits
from tidewater.session import cut_lineage, read_table, write_through

# A changed word in a long line is a repeat, a changed digit in a short one is not:
# one edit for so many characters, up to the most.
EDIT_SPACING = 20
MAX_EDITS = 5
# Shorter lines must be equal to count as repeated.
SHORTEST_NEAR = 20
# Longer segments tell lines apart no better.
LONGEST_SEGMENT = 32
# Lines that meet are compared with those in the same or the next band of so many lengths.
LENGTH_BAND = 16
# Bits of a line's sketches that one edit can change: it takes away two pairs of characters and adds two.
BITS_PER_EDIT = 4
# Sketches of so many times 64 bits are compared before texts are; fewer changes cancel out in them.
WIDE_SKETCH = 4


def allowed_edits(length: Column, edits: int | None) -> Column:
    """Edits up to which a line of ``length`` is like a longer one: ``edits``, or by its length."""
    return F.least(F.floor(length / EDIT_SPACING).cast("int"), F.lit(MAX_EDITS)) if edits is None else F.lit(edits)


def window_places(move: int) -> list[int]:
    """Places of which two are ``d`` apart, for every ``d`` up to ``move``."""
    step = max(1, isqrt(move))
    return [*range(step), *range(step, move + step, step)]


def segment_code_lists(lines: DataFrame, edits: int | None, shortest: int) -> DataFrame:
    """Codes of the windows in the segments at each line's ends; lines within ``edits`` share one.

    ``lines`` has ``line_key`` and ``line``; returns ``line_key`` and ``codes``, some of them null.
    Lines of like length are cut alike.  A line near the lower end of its range of
    lengths is also cut like those of the range below.  Lines long enough for the
    longest segments are one range.
    """
    most = MAX_EDITS if edits is None else edits
    width = max(EDIT_SPACING, most)
    long = ceil(max(2 * (most // 2 + 1) * LONGEST_SEGMENT, EDIT_SPACING * MAX_EDITS) / width)
    length = F.length("line")
    ranges = F.array_distinct(
        F.array(*(F.least(F.floor(n / width).cast("int"), F.lit(long)) for n in (length, length - allowed_edits(length, edits))))
    )
    least = F.greatest(F.col("lengths") * width, F.lit(shortest))
    cut = (
        lines.filter(length >= shortest)
        .select("line_key", "line", length.alias("length"), F.explode(ranges).alias("lengths"))
        .withColumn("parts", F.floor(allowed_edits(least, edits) / 2).cast("int") + 1)
        .withColumn("size", F.least(F.floor(least / (F.col("parts") * 2)).cast("int"), F.lit(LONGEST_SEGMENT)))
    )
    # The ends are taken first, so that windows aren't looked for through the whole line.
    both = F.col("size") * F.col("parts")
    ends = cut.select(
        "line_key", "lengths", "parts", "size",
        F.substring("line", F.lit(1), both).alias("end0"), F.substring("line", F.col("length") - both + 1, both).alias("end1"),
    )
    codes = []
    for i in range(most // 2 + 1):
        places = window_places(i)
        size = F.greatest(F.col("size") - places[-1], F.lit(0))
        for end, segment in enumerate((F.lit(i), F.col("parts") - i - 1)):
            for place in places:
                window = F.substring(f"end{end}", F.col("size") * segment + place + 1, size)
                codes.append(F.when(F.col("parts") > i, F.xxhash64(F.lit(2 * i + end), "lengths", window)))
    return ends.select("line_key", F.array(*codes).alias("codes"))


def single_codes(lists: DataFrame) -> DataFrame:
    """A row with ``line_key`` and ``code`` for every code."""
    return lists.select("line_key", F.explode("codes").alias("code")).filter("code IS NOT NULL")


def segment_codes(lines: DataFrame, edits: int | None, shortest: int) -> DataFrame:
    """The codes of ``segment_code_lists``, one in a row."""
    return single_codes(segment_code_lists(lines, edits, shortest))


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Documents are told apart by id and text, so that a repeated id does no harm."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on ``text_key`` and ``doc_id``, which may be null."""
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = (F.col("text_key") == F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return docs.join(found, same, how).drop("_doc_id", "_text_key")


def _shared_codes(codes: DataFrame) -> DataFrame:
    """Codes that different lines have.

    Lines are told apart by 32 bits here, which takes two for one in four billion.
    """
    line = F.hash("line_key")
    ends = codes.groupBy("code").agg(F.min(line).alias("a"), F.max(line).alias("b"))
    return cut_lineage(ends.filter("a != b").select("code"))


def pieces(line: str) -> Column:
    """A hash of every piece of a line; pieces end after each character other than A-Z and a-z.

    There are far fewer of them than of characters.  An edit changes, splits or
    joins pieces, at most ``BITS_PER_EDIT`` of them before and after together.
    """
    return F.transform(F.split(line, "(?<=[^A-Za-z])"), lambda piece: F.hash(piece))


def neighbours(line: str) -> Column:
    """A hash of every pair of neighbouring characters."""
    characters = F.split(line, "")
    return F.zip_with(characters, F.slice(characters, F.lit(2), F.greatest(F.size(characters) - 1, F.lit(0))), lambda a, b: F.hash(a, b))


def sketch(pairs: Column) -> Column:
    """64 bits, each telling whether an odd number of ``pairs`` falls on it."""
    one = F.lit(1).cast("long")
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda bits, pair: bits.bitwiseXOR(F.call_function("shiftleft", one, pair.bitwiseAND(63))))


def wide_sketch(pairs: Column) -> Column:
    """``WIDE_SKETCH`` sketches, each of its own share of ``pairs``."""

    def share(pairs: Column, number: int) -> Column:
        return F.filter(pairs, lambda pair: F.pmod(F.shiftright(pair, 6), F.lit(WIDE_SKETCH)) == number)

    return F.transform(F.array(pairs), lambda pairs: F.array(*(sketch(share(pairs, i)) for i in range(WIDE_SKETCH))))[0]


def changed_bits(a: str, b: str) -> Column:
    """In how many bits two wide sketches differ; at most ``BITS_PER_EDIT`` for each edit between their lines."""
    return reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(WIDE_SKETCH)))


def distance_within(a: str, b: str, most: int) -> Column:
    """Edits between the lines of ``a`` and ``b``, which have ``line`` and ``length``; -1 if more than ``most``.

    Eighths of the shorter line that are equal at either end are left out first.
    """
    lines = [(F.col(f"{side}.line"), F.col(f"{side}.length")) for side in (a, b)]
    shorter = F.least(*(length for _, length in lines))
    eighth = F.floor(shorter / 8).cast("int")
    head = tail = F.lit(0)
    for i in range(1, 8):
        size = eighth * i
        x, y = (F.substring(line, F.lit(1), size) for line, _ in lines)
        head = F.when(x == y, size).otherwise(head)
        x, y = (F.substring(line, length - size + 1, size) for line, length in lines)
        tail = F.when(x == y, size).otherwise(tail)

    def between(ends: Column) -> Column:
        skip = ends["head"]
        left_out = skip + F.least(ends["tail"], shorter - skip)
        return F.levenshtein(*(F.substring(line, skip + 1, length - left_out) for line, length in lines), most)

    return F.transform(F.array(F.struct(head.alias("head"), tail.alias("tail"))), between)[0]


def _near_lines(placed: DataFrame, edits: int | None, shortest: int) -> DataFrame:
    """Of the different lines, the ``origin`` of each that has an earlier one within ``edits``.

    A line only has to find one earlier line, so groups of like lines give a row
    for each line and never one for each pair.
    """
    most = MAX_EDITS if edits is None else edits
    # Kept, so that texts are cut once; a list for each line takes less room than its codes in rows.
    codes = single_codes(write_through(segment_code_lists(placed.select("line_key", "line"), edits, shortest)))
    shared = _shared_codes(codes)
    met = mostly_wanted(codes, "code", shared).distinct().join(shared, "code")
    wanted = cut_lineage(met.groupBy("line_key").agg(F.collect_set("code").alias("codes")))
    # Each wanted line moves once for all its copies in a task.
    found = mostly_wanted(placed, "line_key", wanted).groupBy("line_key").agg(F.min("origin").alias("origin"), F.any_value("line").alias("line"))
    texts = cut_lineage(found.join(wanted, "line_key").withColumns({"sketch": sketch(pieces("line")), "length": F.length("line")}))

    def alike(x: str, y: str) -> tuple[Column, Column]:
        """Whether two lines can be near by length and sketch, and the edits allowed between them."""
        allowed = allowed_edits(F.least(f"{x}.length", f"{y}.length"), edits)
        close = F.bit_count(F.col(f"{x}.sketch").bitwiseXOR(F.col(f"{y}.sketch"))) <= BITS_PER_EDIT * allowed
        return (F.col(f"{x}.code") == F.col(f"{y}.code")) & (F.abs(F.col(f"{x}.length") - F.col(f"{y}.length")) <= allowed) & close, allowed

    # Lines look for others like them without their texts first.  Two lines count as met at the least code they share.
    band = max(LENGTH_BAND, most)
    marks = texts.select("line_key", "sketch", "length", "codes", F.explode("codes").alias("code"), F.floor(F.col("length") / band).alias("band"))
    around = F.array_distinct(F.array(*(F.floor((F.col("length") + d) / band) for d in (-most, most))))
    x, y = marks.withColumn("band", F.explode(around)).alias("x"), marks.alias("y")
    least = F.array_min(F.array_intersect("x.codes", "y.codes")) == F.col("x.code")
    meeting = alike("x", "y")[0] & (F.col("x.band") == F.col("y.band")) & (F.col("x.line_key") != F.col("y.line_key")) & least
    met = x.join(y, meeting, "left_semi").groupBy("line_key").agg(F.collect_set("code").alias("codes"))
    # Kept, so that wide sketches are made only of lines that met one like them, and once.
    sides = cut_lineage(met.join(texts.drop("codes"), "line_key").withColumn("wide", wide_sketch(neighbours("line"))))
    sides = sides.withColumn("code", F.explode("codes"))
    late, early = sides.alias("late"), sides.alias("early")
    close, allowed = alike("late", "early")
    close &= changed_bits("late.wide", "early.wide") <= BITS_PER_EDIT * allowed
    once = F.array_min(F.array_intersect("late.codes", "early.codes")) == F.col("late.code")
    # The distance of lines further apart is -1, which becomes the greatest number.
    distance = distance_within("late", "early", most).bitwiseAND((1 << 31) - 1)
    earlier = close & (F.col("early.origin") < F.col("late.origin")) & once & (distance <= allowed)
    return late.join(early, earlier, "left_semi").select("origin").distinct()


def drop_repeated_lines(docs: DataFrame, edits: int | None = None, shortest: int = SHORTEST_NEAR) -> DataFrame:
    """Remove every line that occurs earlier, equal or within ``edits`` character edits.

    By default, the shorter line's length decides: one edit for 20 characters, at
    most 5.
    Earlier means a smaller doc_id, or an earlier line of the same document.
    Lines are separated by line feeds and judged on the input, not on what is
    left.  Lines of fewer than ``shortest`` characters must be equal.  Blank lines
    stay.  All columns are kept, ``text`` without the removed lines; ``n_lines``
    and ``n_removed`` are added or replaced.  Null texts stay null and have no
    lines.  Rows equal in doc_id and text count as one document and stay alike.
    """
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    keyed = _with_text_key(docs.select(others.alias("row"), "doc_id", "text"))
    placed = keyed.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter(
        F.col("line").rlike("\\S")
    )
    placed = placed.select(F.xxhash64("line", F.length("line")).alias("line_key"), F.struct("doc_id", "line_no", "text_key").alias("origin"), "line")
    lines = cut_lineage(placed.groupBy("line_key").agg(F.min("origin").alias("origin"), F.count("*").alias("places")))
    repeated = lines.filter("places > 1").select("line_key", F.col("origin").alias("first"))
    copies = placed.select("line_key", "origin").join(repeated, "line_key").filter("origin != first").select("origin")
    removed = cut_lineage(
        copies.union(_near_lines(placed, edits, shortest))
        .groupBy("origin.doc_id", "origin.text_key").agg(F.collect_set("origin.line_no").alias("removed"))
    )
    # Documents that keep all their lines stay where they are.
    document = F.xxhash64("doc_id", "text_key").alias("document")
    marked = with_bits(keyed.select("*", document), "document", removed.select(document)).drop("document")
    whole = marked.filter("NOT maybe").withColumn("removed", F.lit(None).cast("array<int>"))
    found = _join_documents(marked.filter("maybe"), removed, "left").unionByName(whole)
    # A column of its own, so that a text is split once and not for every line.
    found = found.withColumn("_lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("removed"))
    left = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(left)
    return found.select(
        *(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` without repeated lines: their text and the number of lines before and removed."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
