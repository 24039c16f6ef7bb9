"""Digests, proofs and audits compared with a plain hash tree."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tidewater.llm.manifest import audit_documents, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, rank string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each leaf the digests before and after it in each run, from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i - i % 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows):
    key = lambda r: (r[2] is not None, (r[2] or "").encode())
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    groups = [sorted(g, key=order) for _, g in groupby(sorted(rows, key=key), key=key)]
    tops = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([top for top, _ in tops])
    return sorted(
        (str(r[0]), leaf(r), top, root, sha("".join(a + b for a, b in path + upper)))
        for g, (top, paths), upper in zip(groups, tops, above, strict=True)
        for r, path in zip(g, paths, strict=True)
    )


def audit(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    received = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    return audit_documents(docs, received).withColumn("proof", proof_digest(F.col("path"))).collect()


def test_proofs_match_a_plain_tree(spark):
    rng = random.Random(3)
    sizes = {"en": 530, "é": 65, None: 9, "": 8, "solo": 1, **{f"x{i}": 2 for i in range(6)}}
    rows = [(0, None, lang, None, None, 1, "r") for lang in sizes]
    for lang, size in sizes.items():
        rows += [(rng.randrange(10**12), rng.choice(["a", None]), lang, i, "ünï\n" * (i % 4), i, "") for i in range(1, size)]
    rows += [(None, "a", "en", 1, "no id", 1, ""), (7, "a", "en", 1, "twice", 1, ""), (7, "a", "en", 1, "twice", 1, ""), (7, "b", "en", 1, "other", 1, "")]
    got = audit(spark, rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    texts = {leaf(r): r[4] for r in rows}
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert all(r.verified == (r.doc_id is None or r.doc_id % 5 != 0 or texts[r.leaf] is None) for r in got)


def test_one_language_one_document_none(spark):
    row = (3, "a", "en", 1, "only", 1, "")
    assert [(r.leaf, r.subroot, r.root, r.verified, r.path) for r in audit(spark, [row])] == [(leaf(row),) * 3 + (True, [])]
    rows = [(i, "a", "en", 1, "text", 1, "") for i in range(1, 10)]
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in audit(spark, rows)) == expected(rows)
    assert audit(spark, []) == []
