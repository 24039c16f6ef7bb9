"""Every stage on made-up documents, with odd rows and clashing column names."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n_removed string, row int"


def made_up_documents():
    rng = np.random.default_rng(7)
    words = [f"{a}{b}{c}" for a in "bdk" for b in "aeio" for c in ("n", "st", "lor", "m")]
    texts = ["\n".join(" ".join(rng.choice(words, 12)) + "." for _ in range(6)) for _ in range(40)]
    copies = [texts[0], texts[1].replace("\n", " ") + " at the end", texts[1].replace("\n", " ")]
    odd = [None, "", "12 34", *copies]
    rows = [(i, t, "xa" if i % 5 else None, f"s{i % 3}", None, "", "", i) for i, t in enumerate(texts + odd)]
    return [*rows, rows[4], (None, "a text with no id at all", None, None, 3, "", "", 1)]


def test_stages_take_effect(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    named = stages["language identification"](spark, docs, "")
    assert {r.doc_id for r in named.collect()} == {*range(40), 43, 44, 45, None}
    assert named.filter("lang IS NULL").count() == 0
    lines = stages["line deduplication"](spark, named, "")
    assert {r.doc_id for r in lines.collect()} == {*range(40), 44, 45, None}
    single = stages["near-duplicate removal"](spark, lines, "")
    ids = [r.doc_id for r in single.collect()]
    assert sorted(i for i in ids if i is not None) == [*range(40)] and None in ids
    mixed = stages["source mixing"](spark, single, "")
    assert {r.doc_id for r in mixed.collect()} <= set(ids)
    assert all(f.columns == docs.columns for f in (named, lines, single, mixed))
    packed = stages["packing"](spark, mixed, "")
    assert packed.filter("start = 0").count() == mixed.count()


def test_the_whole_run_and_no_documents(spark, scratch_dir):
    spark.createDataFrame(made_up_documents(), SCHEMA).write.parquet(f"{scratch_dir}/a/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/a").count() > 0
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/b/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/b").count() == 0
