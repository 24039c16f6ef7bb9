"""Point-in-time joins of trades with versioned customer data.

A customer version is valid from its ``event_time`` on; among versions at the
same time the highest ``version_id`` wins.  The as-of join attaches to a
trade the newest version at or before the trade's event time.  It is built
from a tagged union of trades and versions, ordered per customer by time with
versions first at equal times, and a running maximum of the version struct
(see ``operators.ordered``), so a customer with a large share of trades is
spread over many tasks and no inequality join is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import ordered_rows, running_aggregate
from tidewater.session import write_through

NO_CUSTOMER_INFO = "No customer info available"
TRADE_COLUMNS = ["trade_id", "arrival_time", "event_time", "customer_id", "trade_info"]
ENRICHED_COLUMNS = [*TRADE_COLUMNS, "version_id", "customer_info"]


def latest_versions(versions: DataFrame, as_of=None) -> DataFrame:
    """Each customer's newest version, optionally among those valid at ``as_of``.

    ``max`` over (event_time, version_id, ...) combines map-side, so the hot
    customer costs one row per task before the shuffle.
    """
    if as_of is not None:
        versions = versions.filter(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    best = versions.groupBy("customer_id").agg(
        F.max(F.struct("event_time", "version_id", "customer_info")).alias("v")
    )
    return best.select(
        "customer_id",
        F.col("v.version_id").alias("version_id"),
        F.col("v.event_time").alias("event_time"),
        F.col("v.customer_info").alias("customer_info"),
    )


def validity_periods(versions: DataFrame) -> DataFrame:
    """From when until when each version was valid; ``valid_to`` is null for a customer's newest.

    Of versions at the same time only the one with the highest id is ever valid.
    """
    keys = ["customer_id"]
    best = versions.groupBy("customer_id", "event_time").agg(F.max(F.struct("version_id", "customer_info")).alias("v"))
    backwards = [F.col("event_time").desc()]
    # Of the times after a version, the next one is the greatest when negated.
    following = {"later": ("max", -F.unix_micros("event_time"))}
    scanned = running_aggregate(ordered_rows(best, keys, backwards), keys, backwards, following, include_current=False)
    return scanned.select(
        "customer_id", "v.version_id", F.col("event_time").alias("valid_from"),
        F.timestamp_micros(-F.col("later")).alias("valid_to"), "v.customer_info",
    )


def merge_versions(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of versions into a snapshot; idempotent and order-independent."""
    cols = ["customer_id", "version_id", "event_time", "customer_info"]
    return latest_versions(snapshot.select(*cols).unionByName(batch.select(*cols)))


def _with_best_version(trades: DataFrame, versions: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each trade ``best``, the newest version with equal ``keys`` at or before its event time."""
    kept = [c for c in trades.columns if c not in (*keys, "event_time")]
    version = F.struct("event_time", "version_id", "customer_info", F.col("arrival_time").alias("arrived"))
    known = versions.select(*keys, "event_time", F.lit(0).alias("side"), version.alias("version"))
    asking = trades.select(*keys, "event_time", F.lit(1).alias("side"), F.struct(*kept).alias("trade"))
    tagged = known.unionByName(asking, allowMissingColumns=True)
    order = [F.col("event_time").asc(), F.col("side").asc()]
    scanned = running_aggregate(ordered_rows(tagged, keys, order), keys, order, {"best": ("max", F.col("version"))})
    return scanned.filter("side = 1").select(*keys, "event_time", "trade.*", "best")


def _enriched(answers: DataFrame) -> DataFrame:
    """Spell out ``best``; trades without a version say so."""
    info = F.when(F.col("best").isNull(), F.lit(NO_CUSTOMER_INFO)).otherwise(F.col("best.customer_info"))
    return answers.select(*TRADE_COLUMNS, F.col("best.version_id").alias("version_id"), info.alias("customer_info"))


def asof_enrich(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach to every trade the customer version valid at its event time.

    Trades without such a version keep a null ``version_id`` and get the text
    ``No customer info available``.  Batch only.
    """
    return _enriched(_with_best_version(trades.select(*TRADE_COLUMNS), versions, ["customer_id"]))


def _best_arrived(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each trade ``best``: the newest version at or before its event time among those that had arrived.

    Each customer's versions are numbered 0, 1, ... by arrival, so those that had
    arrived by a trade are the first ``n`` of them.  The binary digits of ``n``
    cut these into at most log2(n) + 1 blocks whose lengths are powers of two.  One
    as-of scan finds the best version in every block, and the best of a trade's
    blocks is its answer.  The number of passes is the same for any data.
    """
    columns = ["customer_id", "arrival_time"]
    order = [F.col("arrival_time").asc(), F.col("side").asc()]
    asking = trades.select(*columns, F.lit(1).alias("side"), F.struct(*TRADE_COLUMNS, F.monotonically_increasing_id().alias("row")).alias("trade"))
    customers = trades.select("customer_id").distinct()
    known = versions.join(customers, "customer_id", "left_semi").select(
        *columns, F.lit(0).alias("side"), F.struct("event_time", "version_id", "customer_info").alias("version")
    )
    arrivals = ordered_rows(known.unionByName(asking, allowMissingColumns=True), ["customer_id"], order)
    counted = running_aggregate(arrivals, ["customer_id"], order, {"n": ("sum", (1 - F.col("side")).cast("long"))})

    # A block that some trade uses has an even number among the blocks of its length.
    most = counted.filter("side = 1").groupBy("customer_id").agg(F.max("n").alias("most")).filter("most > 0")
    levels = F.sequence(F.lit(0), F.floor(F.log2("most")).cast("int"))
    blocks = (
        counted.filter("side = 0").join(most, "customer_id").filter("n <= most")
        .select("customer_id", "arrival_time", "version.*", (F.col("n") - 1).alias("at"), F.explode(levels).alias("level"))
        .withColumn("block", F.expr("shiftright(at, level)"))
        .filter("block % 2 = 0")
    )
    digits = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda i: F.call_function("shiftright", F.col("n"), i) % 2 == 1)
    parts = (
        counted.filter("side = 1").select("trade.*", "n", F.explode_outer(digits).alias("level"))
        .withColumn("block", F.expr("shiftright(n, level) - 1"))
        .drop("n")
    )
    found = _with_best_version(parts, blocks, ["customer_id", "level", "block"])
    return found.groupBy("row", *TRADE_COLUMNS).agg(F.max("best").alias("best"))


def _both_answers(trades: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each trade's provisional and its final answer."""
    final = write_through(_with_best_version(trades.select(*TRADE_COLUMNS), versions, ["customer_id"]))
    in_time = F.col("best").isNull() | F.coalesce(F.col("best.arrived") <= F.col("arrival_time"), F.lit(False))
    late = _best_arrived(final.filter(~in_time), versions)
    return _enriched(final.filter(in_time)).unionByName(_enriched(late)), _enriched(final)


def provisional_enrich(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """What a low-latency join knows when a trade arrives: the newest version with
    event_time at or before the trade's that had also *arrived* by the trade's arrival.

    This is the as-of answer, except for trades whose as-of version arrived too
    late.  Only these are looked up again among the versions that had arrived.
    """
    return _both_answers(trades, versions)[0]


def low_latency_enrich(trades: DataFrame, versions: DataFrame, only_changes: bool = False) -> DataFrame:
    """Provisional (is_final false) and final (is_final true) enrichment of every trade.

    With ``only_changes`` the final row is kept only when its version differs
    from the provisional one (a null and a non-null id count as different).
    The as-of answer feeds both kinds of row, so it is written once to the
    checkpoint folder rather than recomputed for each.
    """
    provisional, final = _both_answers(trades, versions)
    provisional = provisional.withColumn("is_final", F.lit(False))
    final = final.withColumn("is_final", F.lit(True))
    cols = ["trade_id", "arrival_time", "is_final", "event_time", "customer_id", "trade_info", "version_id", "customer_info"]
    if only_changes:
        keys = ["trade_id", "arrival_time"]
        prov_ids = provisional.select(*keys, F.col("version_id").alias("p_version"))
        changed = final.join(prov_ids, keys).filter(~F.col("version_id").eqNullSafe(F.col("p_version")))
        return provisional.select(*cols).unionByName(changed.select(*cols))
    return provisional.select(*cols).unionByName(final.select(*cols))
