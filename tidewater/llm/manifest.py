"""A manifest that fixes every document of a table in one digest, and proofs for single documents.

Documents of a language are the leaves of a hash tree, in order of their ids;
the tops of these trees are the leaves of one more tree, whose top is the root.
The store holds, for each digest, the digests that it was made from.  A proof is
found by descending from the root: the digits of a document's rank choose one
digest of each run, and those not chosen are the proof.  Documents with a common
beginning of their ranks share the descent, so no digest is looked up twice
for one place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import dense_sequence
from tidewater.session import write_through

# Columns that a leaf covers, and how many digests make one of the next level.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8


class HashTrees(NamedTuple):
    """``tops``: tree, digest; ``runs``: for each level from the leaves up, digest and children."""

    tops: DataFrame
    runs: list[DataFrame]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _run_of(position: str) -> Column:
    return F.floor(F.col(position) / RUN).cast("long")


def build_trees(leaves: DataFrame) -> HashTrees:
    """Hash runs of digests, level by level, until each tree has one left.

    ``leaves`` has ``tree``, ``position`` from 0 without gaps, ``size``, the leaves
    of the tree, and ``digest``.  Each level is written to the shared folder.
    """
    columns = ["tree", "position", "size", "digest"]
    tops, runs, level = leaves.filter("size = 1"), [], leaves
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"]
        level = write_through(
            level.filter("size > 1")
            .groupBy("tree", _run_of("position").alias("position"), F.ceil(F.col("size") / RUN).alias("size"))
            .agg(run.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        )
        runs.append(level.select("digest", "children"))
        tops = tops.select(columns).union(level.filter("size = 1").select(columns))
        most = -(-most // RUN)
    return HashTrees(tops.select("tree", "digest"), runs)


def _others(children: Column, digit: Column) -> Column:
    """The digests of a run before and after the chosen one."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(children, digit + 2, F.lit(RUN)), "").alias("after"))


def _look_up(places: DataFrame, runs: DataFrame) -> DataFrame:
    """Add what each place's digest was made from; null for trees that are not as high."""
    return places.join(runs.dropDuplicates(["digest"]), "digest", "left")


def _step_down(opened: DataFrame) -> DataFrame:
    """From each place to all digests below it, with the others of their run added to the path."""
    lower, digit = F.col("children").isNotNull(), F.col("digit")
    below = opened.select("*", F.posexplode(F.coalesce("children", F.array("digest"))).alias("digit", "child"))
    return below.withColumns({
        "position": F.when(lower, F.col("position") * RUN + digit).otherwise(F.col("position")),
        "path": F.when(lower, F.concat("path", F.array(_others(F.col("children"), digit)))).otherwise(F.col("path")),
        "digest": F.col("child"),
    }).drop("children", "digit", "child")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda below, run: F.sha2(F.concat(run["before"], below, run["after"]), 256))


def audit_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Prove every document, and test the text that was received for it against the root.

    ``docs`` has the columns of the ``documents`` table as they were recorded, and
    ``received`` is the text to test.  Returns ``doc_id``, ``lang``, ``leaf``, its
    digest, ``subroot``, the digest of its language, ``root``, ``path``, the other
    digests of each run from the leaf up, ``folded_root``, which the received text
    leads to, and ``verified``, whether that is the root.

    Nulls count as values of their own; languages and ids ascend with null first.
    Rows that share a doc_id are ordered by their digests.  Other columns are
    neither covered nor returned.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    # Digests are written first: ordering reads its input twice.
    leaves = write_through(docs.select(
        "doc_id", "lang",
        leaf_digest(*(F.col(c) for c in COLUMNS)).alias("digest"),
        leaf_digest(*(received if c == "text" else F.col(c) for c in COLUMNS)).alias("received"),
    ))
    ranked = write_through(dense_sequence(leaves, ["lang"], [F.col("doc_id").asc(), F.col("digest").asc()], "rank"))
    languages = dense_sequence(ranked.groupBy("lang").agg(F.max("rank").alias("size")), [], [F.col("lang").asc()], "tree")
    languages = write_through(languages.withColumnRenamed("lang", "_lang"))
    leaves = ranked.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("position", F.col("rank") - 1).drop("_lang", "rank")

    by_language = build_trees(leaves.select("tree", "position", "size", "digest"))
    whole = build_trees(by_language.tops.select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("position"), F.lit(languages.count()).alias("size"), "digest"
    ))
    top = whole.tops.first()
    root = F.lit(top.digest if top else None).cast("string")

    places = spark.range(1).select(root.alias("digest"), F.lit(0).cast("long").alias("position"), F.expr(
        "cast(array() as array<struct<before: string, after: string>>)"
    ).alias("path"))
    for runs in reversed(whole.runs):
        places = _step_down(_look_up(places, runs))
    places = places.select((F.col("position") + 1).alias("tree"), F.lit(0).cast("long").alias("position"), "digest", F.col("digest").alias("subroot"), "path")
    opened = places.withColumn("children", F.lit(None).cast("array<string>"))
    for runs in reversed(by_language.runs):
        opened = _look_up(_step_down(opened), runs)

    # The lowest runs meet their documents here, so a path moves once for all documents of a run.
    runs = opened.select(F.col("tree").alias("_tree"), F.col("position").alias("_run"), "subroot", "path", "children")
    digit = (F.col("position") % RUN).cast("int")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(_others(F.col("children"), digit))))
    proven = leaves.join(runs, (F.col("tree") == F.col("_tree")) & (_run_of("position") == F.col("_run")))
    proven = proven.select("doc_id", "lang", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.reverse(path).alias("path"), "received")
    folded = proven.withColumn("folded_root", fold(F.col("received"), F.col("path"))).drop("received")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
