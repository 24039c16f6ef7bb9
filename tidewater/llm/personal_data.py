"""Personal data in texts: exact patterns, extended by contexts learned from what they find.

Emails, IP addresses, payment cards and phone numbers are found by their form.
Long random strings are seeds too, of the kind ``secret``, but count only where
their context is trusted.  The seeds stand in contexts, the two words before them, where earlier
identifiers count as equal.  Contexts in which
nearly every identifier-like word is a seed, or has become one, are trusted,
and further identifier-like words in them count as personal data of that kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, read_table

# In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
# A kind that only contexts confirm; it comes after the others.
SECRET = "secret"
# Each pattern can start a match only where a run of its first characters begins
# or the last match ended, and gives nothing back, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold to be searched at all.
MARKS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "\\+[0-9]"}
IP_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
# Words with a digit or an at sign, which may be identifiers.
MENTION = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CONTEXT = r"(\S+\s+\S+)\s+\z"
CONTEXT_CHARACTERS = 100

# Words that may be keys or tokens: long runs of hexadecimal or base64 characters.
SECRET_FORM = r"\A(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9+/_]{32,}+={0,2}\z"
# What such strings are called where they identify content and protect nothing.
DIGEST_NAMES = ("checksum", "commit", "digest", "etag", "fingerprint", "hash", "integrity", "md5", "revision", "sha1", "sha256", "sha512")

ROUNDS = 3
# A context is trusted with this score and this many different instances.
TRUSTED_SCORE = 0.9
TRUSTED_INSTANCES = 5


def find_spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern as an array of (start, end, value, before), in code points, end exclusive.

    ``before`` is the end of the text before the match, with a sign in place of
    each earlier match: ``@`` if it holds one, else ``0``.
    """
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    none = F.expr("named_struct('at', 0, 'before', '', 'found', cast(array() AS array<struct<start:int,end:int,value:string,before:string>>))")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["match"])
        before = F.right(F.concat(state["before"], step["gap"]), F.lit(CONTEXT_CHARACTERS))
        sign = F.when(F.contains(step["match"], F.lit("@")), "@").otherwise("0")
        span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(before, sign).alias("before"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.aggregate(F.filter(steps, lambda s: s["match"].isNotNull()), none, add, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"\A{IP_PART}(?:\.{IP_PART}){{3}}\z")
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _spans_of(text: Column, rank: int, kind: str) -> Column:
    """Valid spans of one kind; texts without its mark aren't searched."""

    def span(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
        )

    spans = F.transform(F.filter(find_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])), span)
    none = F.expr("cast(array() AS array<struct<start:int,rank:int,end:int,kind:string,value:string>>)")
    return F.when(text.rlike(MARKS[kind]), spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """Personal data found by form, as (start, rank, end, kind, value) in order of start, then kind."""
    return F.array_sort(F.concat(*(_spans_of(text, rank, kind) for rank, kind in enumerate(KINDS))))


def _mentions(text: Column) -> Column:
    """Identifier-like words that have two words before them, without the punctuation around them."""

    def trim(s: Column) -> Column:
        value = F.regexp_extract(s["value"], r"\A[\"'(<\[{]*+(.*?)[\"')>\]}.,;:!?]*+\z", 1)
        start = s["start"] + F.length(F.regexp_extract(s["value"], r"\A[\"'(<\[{]*+", 0))
        context = F.lower(F.regexp_replace(F.regexp_extract(s["before"], CONTEXT, 1), r"\s+", " "))
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), context.alias("context"))

    found = F.filter(F.transform(find_spans(text, MENTION), trim), lambda m: (m["context"] != "") & (m["value"] != ""))
    none = F.expr("cast(array() AS array<struct<start:int,end:int,value:string,context:string>>)")
    return F.when(text.rlike("[0-9@]"), found).otherwise(none)


def trusted_contexts(mentions: DataFrame) -> DataFrame:
    """Score contexts and instances in turn; returns the trusted pairs of ``context`` and ``kind``.

    ``mentions`` has ``context``, ``value`` and ``kind`` (null unless a seed).  An
    instance is worth 1 for the kind it is a seed of, else the best score of its
    contexts.  A context's score is the mean worth of its different instances.
    """
    edges = cut_lineage(mentions.groupBy("context", "value").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("context").agg(F.count("*").alias("n"))
    worth = edges.filter("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("worth")).distinct()
    seeds = worth
    for _ in range(ROUNDS):
        sums = edges.select("context", "value").join(worth, "value").groupBy("context", "kind").agg(
            F.sum("worth").alias("sum"), F.count("*").alias("known")
        )
        scores = cut_lineage(
            sums.join(sizes, "context").select("context", "kind", (F.col("sum") / F.col("n")).alias("score"), "known")
            .filter((F.col("score") >= TRUSTED_SCORE) & (F.col("known") >= TRUSTED_INSTANCES))
        )
        found = edges.select("context", "value").join(scores, "context").select("value", "kind", F.col("score").alias("worth"))
        worth = seeds.union(found).groupBy("value", "kind").agg(F.max("worth").alias("worth"))
    return scores.select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id``, ``base`` and ``added``.

    Both are arrays of (start, rank, end, kind, value) in order of start; offsets
    count code points, the end is exclusive.  ``base`` holds what is found by
    form: matches of one kind don't overlap, and those with an impossible address
    part, check digit or number of digits are dropped.  ``added`` holds words in
    trusted contexts that no base span touches.  Null and empty texts have
    neither.  Rows with null or repeated ids are scanned on their own.  Further
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = cut_lineage(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), base_spans(text).alias("base"), _mentions(text).alias("mentions"))
    )
    mention = scanned.select("row", "base", F.explode("mentions").alias("m"))
    met = F.filter("base", lambda s: (s["start"] < F.col("m.end")) & (s["end"] > F.col("m.start")))
    seed = F.get(F.filter("base", lambda s: s["start"] == F.col("m.start")), F.lit(0))
    # A seed can have several words; as an instance it counts whole.
    whole = [F.coalesce(seed[c], F.col(f"m.{c}")).alias(c) for c in ("end", "value")]
    secret = (F.size(met) == 0) & F.col("m.value").rlike(SECRET_FORM) & ~F.col("m.context").rlike("|".join(DIGEST_NAMES))
    kind = F.coalesce(seed["kind"], F.when(secret, SECRET))
    judged = mention.select("row", "m.start", *whole, "m.context", kind.alias("kind"), (F.size(met) > 0).alias("known"))
    trusted = trusted_contexts(judged.filter("kind IS NOT NULL OR NOT known").select("context", "value", "kind"))
    order = F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), F.col("t.kind")).cast("int") - 1
    added = (
        judged.filter("NOT known").drop("kind").alias("j").join(trusted.alias("t"), "context")
        .groupBy("row").agg(F.array_sort(F.collect_set(
            F.struct("start", order.alias("rank"), "end", F.col("t.kind").alias("kind"), "value")
        )).alias("added"))
    )
    none = F.expr("array()").cast(added.schema["added"].dataType)
    return scanned.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in each of the ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
