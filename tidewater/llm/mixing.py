"""Mixing sources to target token shares by entropy balancing."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, read_table

MOST_COPIES = 3
# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
NEWTON_STEPS = 60
# Hash bins of documents of like size, and size bands for each doubling.
BINS = 1 << 16
BANDS = 8


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn and share
    the sum of all sizes.  A target stops at ``most`` times its source's size and
    the others share the excess by weight.  Sources stop in order of limit over
    weight, so running sums find the words that a unit of weight gets in the end.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = totals.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), place % len(weights)),
        "limit": F.lit(most) * F.col("source_size"),
    })
    before = every.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    heavy = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = ranked.withColumn("level", words / heavy)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every)
    target = F.least(F.col("limit").cast("double"), F.coalesce(open_level, F.lit(0.0)) * F.col("weight"))
    return leveled.select(*totals.columns, target.alias("target"))


def _mean(band: Column) -> Column:
    return band["words"] / band["n"]


def _tilted(tilt: Column, band: Column) -> Column:
    return F.least(F.exp(tilt * _mean(band)), F.lit(float(MOST_COPIES)))


def balance_rates(targets: DataFrame, steps: int = NEWTON_STEPS) -> DataFrame:
    """Add ``tilt`` and the ``rate`` of each size band to sources with ``source_size``, ``target`` and ``bands``.

    ``bands`` lists a source's documents by size, as (band, n, words).  Of all
    rates up to the limit whose words sum to the target, those closest in entropy
    to taking every document once are ``exp(tilt * size)``, cut at the limit.
    The tilt minimises the convex dual.  Each Newton step sums the words taken,
    and their squares for the slope, over all bands; a step that leaves the range
    known to hold the solution halves that range instead.  A source without
    words or target has rate 0, one with a target at its limit has the limit.
    """
    share = F.try_divide("source_size", "target")
    start = F.struct(
        F.least(-F.log(share), F.lit(0.0)).alias("low"),
        F.when(share < 1, F.lit(log(MOST_COPIES))).otherwise(0.0).alias("high"),
        F.lit(0.0).alias("tilt"),
    )

    def narrow(state: Column, sums: Column) -> Column:
        short = sums["taken"] < F.col("target")
        low = F.when(short, state["tilt"]).otherwise(state["low"])
        high = F.when(short, state["high"]).otherwise(state["tilt"])
        newton = state["tilt"] - F.try_divide(sums["taken"] - F.col("target"), sums["slope"])
        inside = (newton >= low) & (newton <= high)
        return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"))

    def step(state: Column, _: Column) -> Column:
        tilt = state["tilt"]
        sums = F.aggregate(
            "bands",
            F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("slope")),
            lambda s, b: F.struct(
                (s["taken"] + b["words"] * _tilted(tilt, b)).alias("taken"),
                (s["slope"] + F.when(_tilted(tilt, b) < MOST_COPIES, b["words"] * _mean(b) * _tilted(tilt, b)).otherwise(0.0)).alias("slope"),
            ),
        )
        # As an array's only element, the sums are computed once and not for each use.
        return F.transform(F.array(sums), lambda s: narrow(state, s))[0]

    full = F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - 1e-12)
    some = (F.col("source_size") > 0) & (F.col("target") > 0)

    def rated(band: Column, tilt: Column) -> Column:
        rate = F.when(~some, 0.0).when(full, float(MOST_COPIES)).otherwise(_tilted(tilt, band))
        return F.struct(band["band"].alias("band"), band["n"].alias("n"), _mean(band).alias("mean"), rate.alias("rate"))

    def finish(state: Column) -> Column:
        return F.struct(F.when(some, state["tilt"]).alias("tilt"), F.transform("bands", lambda b: rated(b, state["tilt"])).alias("bands"))

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, finish)
    return targets.select(*(c for c in targets.columns if c != "bands"), F.inline(F.array(solved)))


def _rounded(bands: Column) -> Column:
    """Copies for every document of a band (``whole``), and how many of its documents get one ``extra``.

    From long documents to short ones; what rounding a band takes too much or too
    little, the next bands make up for.
    """
    none = F.expr("named_struct('owed', 0D, 'bands', cast(array() AS array<struct<band:bigint,whole:int,extra:bigint>>))")

    def add(state: Column, band: Column) -> Column:
        whole = F.floor(band["rate"] + 1e-9)
        wanted = F.greatest(band["n"] * (band["rate"] - whole), F.lit(0.0))
        due = F.round(wanted + F.coalesce(F.try_divide(state["owed"], band["mean"]), F.lit(0.0)))
        # Documents that are at the limit, or all left out, stay so.
        open_band = (whole < MOST_COPIES) & (band["rate"] > 0)
        extra = F.when(open_band, F.least(F.greatest(due, F.lit(0.0)), band["n"].cast("double"))).otherwise(0.0)
        taken = F.struct(band["band"].alias("band"), whole.cast("int").alias("whole"), extra.cast("long").alias("extra"))
        return F.struct(
            (state["owed"] + (wanted - extra) * band["mean"]).alias("owed"), F.concat(state["bands"], F.array(taken)).alias("bands")
        )

    return F.aggregate(F.sort_array(bands, asc=False), none, add, lambda state: state["bands"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3) to all columns of ``docs``.

    Documents of like size in a source share a rate, see ``balance_rates``.  Every
    document gets its rate's whole number of copies.  For the remaining fraction,
    a number of documents is taken from each size band, so that errors cancel
    from band to band, and a hash of doc_id and text picks them.  So a source
    misses its target by less than its longest document, and reruns agree.
    Documents are counted where they are read; no task holds a source.  Null
    texts have size 0, a null source is a source of its own, and equal rows are
    taken or left together.  Columns with the added names are replaced; any other
    names may occur.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    # Numbered while at work, so that no name can clash.
    number = {name: f"c{i}" for i, name in enumerate(kept.columns)}
    text = F.col(number["text"])
    sized = kept.toDF(*number.values()).withColumns({"source": F.col(number["source"]), "size": count_words(text)}).withColumns({
        "band": F.floor(F.log2(F.col("size") + 1) * BANDS),
        "bin": F.pmod(F.xxhash64(number["doc_id"], text), F.lit(BINS)),
    })
    cells = cut_lineage(sized.groupBy("source", "band", "bin").agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    bands = cells.groupBy("source", "band").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    totals = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    # A source has few bands: sizes double every BANDS of them.
    listed = bands.groupBy(F.col("source").alias("of")).agg(F.sort_array(F.collect_list(F.struct("band", "n", "words"))).alias("bands"))
    rates = balance_rates(totals.join(listed, F.col("source").eqNullSafe(F.col("of"))))
    wanted = rates.select("of", "source_size", "target", F.inline(_rounded(F.col("bands")))).withColumnRenamed("band", "of_band")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("of_band"))
    seen = F.sum("n").over(Window.partitionBy("of", "of_band").orderBy("bin"))
    last = F.max(F.when(F.col("seen") - F.col("n") / 2 <= F.col("extra"), F.col("bin")))
    choice = (
        cells.join(wanted, same).withColumn("seen", seen)
        .groupBy("of", "of_band").agg(*(F.first(c).alias(c) for c in ("source_size", "target", "whole")), last.alias("last"))
    )
    more = F.coalesce((F.col("bin") <= F.col("last")).cast("int"), F.lit(0))
    names = [F.col(c).alias(name) for name, c in number.items()]
    return sized.join(choice, same).select(*names, "size", "source_size", "target", (F.col("whole") + more).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each of the ``documents``."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
