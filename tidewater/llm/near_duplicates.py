"""Jaccard join of documents on word shingles by vertical partitioning.

The shingles of all documents have one global order, rare ones first.  Two
similar sets must share one of the first shingles of that order, which gives
candidate pairs.  Half of all shingle codes tell first which sets share too few to
have a partner, so that the other half moves for the remaining sets only.  To verify a pair, this order is cut into fragments; the
overlap is counted in each fragment separately and the counts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bitmaps import mostly_wanted
from tidewater.llm.words import hash_runs, hash_words, mix, text_slices
from tidewater.operators.components import connected_components
from tidewater.session import cut_lineage, read_table

# Shingle codes have this many bits, so that a rarity class fits above them in one long.
SHINGLE_BITS = 56
HALF = np.uint64(1 << (SHINGLE_BITS - 1))
# The rarity classes (frequencies from 2, 4, 8, ... on) at which fragments of the order begin.
FRAGMENTS = (1, 2, 4, 8)
# Longs in the parity sketch of a set.
SKETCH = 16


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The set of shingle codes of each row; a shorter text is one shingle of all its words."""
    codes, first = hash_words(batch.column("text"), fold_case=True)
    spare = np.uint64(64 - SHINGLE_BITS)
    runs = hash_runs(codes, words) >> spare
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= words:
            yield row, np.unique(runs[a : b - words + 1])
        else:
            yield row, hash_runs(codes[a:b], b - a) >> spare if b > a else runs[:0]


def _set_key(shingles: np.ndarray) -> int:
    """One code for a whole set; equal sets have equal keys."""
    sums = np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles)), len(shingles)], np.uint64)
    return int(hash_runs(sums, 3).view(np.int64)[0])


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``n_lower`` of them in the lower half of codes, and ``set_key`` (null without words)."""

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s for _, s in _sets(batch, words)]
            keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            lower = pa.array([int(np.searchsorted(s, HALF)) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, lower, keys], ["doc_id", "n_shingles", "n_lower", "set_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(summarize, f"doc_id {kind}, n_shingles long, n_lower long, set_key long")


def _occurrences(docs: DataFrame, words: int, upper: bool) -> DataFrame:
    """Rows (shingle, set_key) of the upper or lower half of codes; a set that repeats within a partition is listed once."""

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, limit=1 << 20):
            kept, keys = [], []
            for _, shingles in _sets(batch, words):
                if len(shingles) and (key := _set_key(shingles)) not in seen:
                    seen.add(key)
                    middle = np.searchsorted(shingles, HALF)
                    kept.append(shingles[middle:] if upper else shingles[:middle])
                    keys.append(key)
            if kept:
                sizes = np.array([len(s) for s in kept])
                columns = [np.concatenate(kept).view(np.int64), np.repeat(np.array(keys, np.int64), sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "set_key"])

    return docs.select("text").mapInArrow(emit, "shingle long, set_key long")


def _shared(occurrences: DataFrame) -> DataFrame:
    """Per ``set_key``, the codes of the shingles it shares with any other set."""
    group = Window.partitionBy("shingle")
    shared = (
        occurrences
        .withColumns({"df": F.count("*").over(group), "lo": F.min("set_key").over(group), "hi": F.max("set_key").over(group)})
        .filter("lo < hi")
    )
    rarity = F.floor(F.log2("df")).cast("long")
    return shared.select("set_key", (F.shiftleft(rarity, SHINGLE_BITS) + F.col("shingle")).alias("code")).groupBy("set_key").agg(
        F.collect_set("code").alias("codes")
    )


def _profiles(docs: DataFrame, sets: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Sets that can have a partner, with the shingles they share with any other set, rare ones first.

    A shingle found in one set only is in no overlap, so it is left out and only
    counted: ``own`` is the number of such shingles.  In ``shared``, the bits above
    a shingle's code hold the binary magnitude of its frequency, so that sorting
    puts rare shingles first.  Sizes come from ``sets``, so that they need not move with each
    shingle.

    A set that has more own shingles in the lower half of codes than a partner
    allows is given up before the upper half moves.
    """
    sizes = sets.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.max("n_shingles").alias("n"), F.max("n_lower").alias("n_lower"))
    enough = F.ceil(F.col("n") * threshold.numerator / threshold.denominator)
    none = F.array().cast("array<long>")
    lower = sizes.join(_shared(_occurrences(docs, words, upper=False)), "set_key", "left").withColumn("lower", F.coalesce("codes", none))
    hopeful = cut_lineage(lower.filter(F.col("n_lower") - F.size("lower") <= F.col("n") - enough).select("set_key", "n", "lower"))
    upper = _shared(mostly_wanted(_occurrences(docs, words, upper=True), "set_key", hopeful))
    profiles = hopeful.join(upper, "set_key", "left").select(
        "set_key", F.sort_array(F.concat("lower", F.coalesce("codes", none))).alias("shared"), "n"
    )
    return profiles.filter((F.size("shared") >= enough) & (F.size("shared") > 0)).withColumn("own", F.col("n") - F.size("shared"))


def _similarities(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (a, b) with their overlap ``common`` and size of their union ``total``.

    Every profile is cut where the rarity of its shingles passes a border of
    ``FRAGMENTS``.  Overlaps are counted fragment by fragment and summed per pair.
    """
    borders = [c << SHINGLE_BITS for c in FRAGMENTS] + [1 << 63]

    def between(first: int, end: int) -> Column:
        return F.filter("shared", lambda s: s.between(first, end - 1))

    parts = [between(first, end) for first, end in zip(borders, borders[1:])]
    fragments = profiles.select("set_key", "n", F.posexplode(F.array(*parts)).alias("fragment", "part")).filter(F.size("part") > 0)
    left = fragments.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("part").alias("part_a"))
    right = fragments.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("part").alias("part_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .withColumn("common", F.size(F.array_intersect("part_a", "part_b")))
        .groupBy("a", "b")
        .agg(F.sum("common").alias("common"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
        .select("a", "b", "common", (F.col("n_a") + F.col("n_b") - F.col("common")).alias("total"))
    )


def _with_sketch(sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``own`` and the longs ``p0``, ``p1``, ... of a parity sketch of the shared shingles.

    Each bit tells whether an odd number of them falls on it.  So two sets differ
    in at least as many shingles as their sketches differ in bits.
    """

    def part(i: int) -> Column:
        mine = F.filter("shared", lambda s: F.shiftright(s, 6).bitwiseAND(SKETCH - 1) == i)
        bit = F.aggregate(mine, F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63).cast("int"))))
        return bit.alias(f"p{i}")

    wanted = profiles.join(sets.select("set_key").distinct(), "set_key", "left_semi")
    return sets.join(wanted.select("set_key", "own", *map(part, range(SKETCH))), "set_key")


def _in_mixed_company(prefix: DataFrame, links: DataFrame) -> DataFrame:
    """Add each set's ``component``, and keep shingles that sets of several components share.

    ``main`` is the component with most sets of the shingle.
    """
    # Only spares comparisons, so the first pass, which joins what meets at one leader, will do.
    groups = connected_components(links, passes=1).withColumnRenamed("node", "set_key")
    placed = prefix.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    main = (
        placed.groupBy("shingle", "component").agg(F.count("*").alias("sets"))
        .groupBy("shingle").agg(F.max(F.struct("sets", "component")).alias("top"), F.count("*").alias("groups"))
        .filter("groups > 1").select("shingle", F.col("top.component").alias("main"))
    )
    return placed.join(main, "shingle")


def similar_sets(docs: DataFrame, sets: DataFrame, words: int = 5, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """Groups of different shingle sets connected by similarities of at least ``threshold``.

    Returns ``node`` (a ``set_key``) and ``component``.  Sets that share an early
    shingle are first compared with one leader per shingle.  What this connects
    needs no further comparison with each other, so a large group of near copies
    costs one comparison per member instead of one per pair.  Of the other pairs
    that share an early shingle, those are compared in full whose sketches and
    distances to the leader allow it: one minus Jaccard similarity obeys the
    triangle inequality.
    """
    profiles = cut_lineage(_profiles(docs, sets, words, threshold))
    early = F.expr("n") - F.ceil(F.col("n") * threshold.numerator / threshold.denominator) + 1 - F.col("own")
    prefix = cut_lineage(
        profiles.filter(early > 0)
        .select("set_key", "n", "own", F.posexplode(F.slice("shared", F.lit(1), early.cast("int"))).alias("at", "s"))
        .select("set_key", "n", (F.col("n") - F.col("own") - F.col("at")).alias("left"), F.col("s").alias("shingle"))
    )
    leaders = prefix.groupBy("shingle").agg(F.min("set_key").alias("leader"), F.count("*").alias("sets")).filter("sets > 1")
    led = prefix.join(leaders.drop("sets"), "shingle")
    first = led.filter("leader != set_key").select(F.col("leader").alias("a"), F.col("set_key").alias("b")).distinct()
    scored = cut_lineage(_similarities(first, profiles))
    similar = F.col("common") * threshold.denominator >= F.col("total") * threshold.numerator
    links = scored.filter(similar).select("a", "b")
    distance = scored.select(F.col("a").alias("leader"), F.col("b").alias("set_key"), (1 - F.col("common") / F.col("total")).alias("far"))
    led = cut_lineage(led.join(distance, ["leader", "set_key"], "left").fillna(0.0, "far"))

    # Members that missed their leader meet one of the largest group's others for each shingle, so that most join it here.
    mixed = _in_mixed_company(led, links)
    other = F.min(F.struct(F.xxhash64("set_key", "shingle"), "set_key"))["set_key"]
    others = mixed.filter("component = main").groupBy("shingle").agg(other.alias("a"))
    second = mixed.filter("component != main").join(others, "shingle").select("a", F.col("set_key").alias("b")).distinct()
    links = cut_lineage(links.union(_similarities(second, profiles).filter(similar).select("a", "b")))

    mixed = _with_sketch(_in_mixed_company(led, links), profiles)
    x, y = mixed.filter("component != main").alias("x"), mixed.alias("y")
    # ``left`` bounds the overlap from this shingle on; a similar pair passes at its first common shingle.
    reach = F.least("x.left", "y.left") * (threshold.numerator + threshold.denominator)
    apart = sum((F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(SKETCH)), F.col("x.own") + F.col("y.own"))
    rest = (
        x.join(
            y,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.main")) | (F.col("x.set_key") < F.col("y.set_key")))
            & (reach >= (F.col("x.n") + F.col("y.n")) * threshold.numerator)
            & (apart * (threshold.denominator + threshold.numerator) <= (F.col("x.n") + F.col("y.n")) * (threshold.denominator - threshold.numerator))
            & (F.abs(F.col("x.far") - F.col("y.far")) <= float(1 - threshold) + 1e-9),
        )
        .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"))
        .distinct()
    )
    return connected_components(links.union(_similarities(rest, profiles).filter(similar).select("a", "b")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """Per document its shingle count and its group of near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links of at least ``threshold`` Jaccard similarity reach.  A-Z count as
    a-z.  Documents with null, empty or blank text have no shingles and stand
    alone.  Rows with a null doc_id are kept; a group of such rows alone has a
    null component_id.  Further columns are ignored.
    """
    sets = cut_lineage(shingle_sets(docs, words))
    groups = similar_sets(docs, sets, words, threshold).withColumnRenamed("node", "set_key")
    classes = (
        sets.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
        .join(groups, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
