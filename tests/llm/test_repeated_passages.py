"""Repeated passages compared with a search of all windows."""

from __future__ import annotations

import random

import numpy as np

from tidewater.llm import repeated_passages
from tidewater.llm.fm_index import FmIndex
from tidewater.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, words int"


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").split()
        drop = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                drop.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop))
    return out


def test_removed_words_equal_a_search_of_all_windows(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)] + ["Ünï", "x" * 500]
    passages = [[rng.choice(words) for _ in range(rng.randint(15, 60))] for _ in range(6)]
    # Made-up texts with shared passages, copies, one word repeated, and no text.
    texts = [None, "", "  ", "again " * 70, "again " * 25, "one two " * 30, "short text"]
    for _ in range(60):
        parts = [[rng.choice(words) for _ in range(rng.randint(0, 40))] for _ in range(3)]
        texts.append("\n".join(" ".join(p + rng.choice([[], *passages])) for p in parts))
    texts += texts[10:20]
    rng.shuffle(texts)
    rows = [(i * 3 - 50, t, 1) for i, t in enumerate(texts)]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute_force(rows, 20)
    assert sum(r.n_removed for r in got) > 500


def test_rows_without_an_id_are_no_origin(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1), (1, text, 1), (2, text, 1), (3, f"so {text}", 1), (None, f"so {text}", 1)]
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, f"so {text}"), (0, text), (1, text), (2, ""), (3, "so")]


def test_no_index_holds_all_surroundings_of_a_common_passage(spark, monkeypatch):
    rng = random.Random(5)
    common = " ".join(f"c{i}" for i in range(30))
    texts = [" ".join([*(f"w{rng.randrange(900)}" for _ in range(9)), common, *(f"w{rng.randrange(900)}" for _ in range(9))]) for _ in range(60)]
    texts += ["again " * 70, " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(9, 70)), f"{common} {common}"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    search, words = repeated_passages._search_shards, []

    def watched(runs, window):
        words.extend(r.n for r in runs.groupBy("name").agg({"words": "count"}).withColumnRenamed("count(words)", "n").collect())
        return search(runs, window)

    monkeypatch.setattr(repeated_passages, "INDEX_WORDS", 400)
    monkeypatch.setattr(repeated_passages, "_search_shards", watched)
    got = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute_force(rows, 20)
    # A run has 20 words at least.
    assert words and max(words) <= 400 // 20


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_backward_search_counts_every_pattern():
    text = np.random.default_rng(1).integers(1, 5, 400)
    index = FmIndex(np.append(text, 0), 5, 6)
    patterns = np.random.default_rng(2).integers(1, 5, (200, 6))
    low, high = index.search(patterns)
    windows = np.lib.stride_tricks.sliding_window_view(text, 6)
    assert (high - low).tolist() == [(windows == p).all(1).sum() for p in patterns]
