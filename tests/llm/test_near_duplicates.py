"""Near-duplicate groups compared with a comparison of all pairs."""

from __future__ import annotations

import random

from tidewater.llm import near_duplicates
from tidewater.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, set_key string, n int"


def brute_force(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.lower() for w in (text or "").split()]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {d: d for d in sets}

    def root(d):
        while least[d] != d:
            d = least[d]
        return d

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 4 * common >= 3 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def made_up_documents():
    """Made-up texts: copies with a few changed words, shared passages, short and empty texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "same " * 40, "same " * 60]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 20, 60, 200]))]
        texts.append(" ".join(base + passage * rng.randint(0, 1)))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + passage * rng.randint(0, 1)))
    rng.shuffle(texts)
    return [(i * 7, t, "extra", i) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_no_documents_and_no_pairs(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "", 1), (4, None, None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(4, 0, 4), (None, 2, None)]


def test_sets_that_share_only_a_passage_are_given_up_halfway(spark, monkeypatch):
    rng = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join([passage, *(f"w{rng.randrange(10**6)}" for _ in range(200))]) for _ in range(20)]
    rows = [(i, text) for i, text in enumerate([*texts, texts[0] + " end"])]
    hopeful = []

    def record(rows, column, wanted):
        hopeful.append(wanted.count())
        return rows

    monkeypatch.setattr(near_duplicates, "mostly_wanted", record)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert hopeful == [2]
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(20)}, 20: 0}
