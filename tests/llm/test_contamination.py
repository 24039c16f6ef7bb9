"""Benchmark passages compared with a search at every word."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import contamination
from tidewater.llm.contamination import mark_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, hits string, code string, items string"
ITEMS = "item_id long, text string, words string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    found = {}
    for doc_id, text, *_ in docs:
        ours, hits, ids = words(text), set(), set()
        for item_id, item, _ in items:
            theirs = words(item)
            n = min(10, len(theirs))
            known = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
            for i in range(len(ours) - n + 1):
                if tuple(ours[i : i + n]) in known:
                    hits |= set(range(i, i + n))
                    ids.add(str(item_id))
        found[doc_id, text] = (len(ours), sorted(hits), sorted(ids))
    return found


@pytest.fixture(scope="module")
def made_up():
    """Made-up texts of few words, so that windows of every length recur."""
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice(["Ab", "ab", "É", "é", "c3", "dd"]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, say(rng.choice([12, 15, 30])), "") for i in range(20)] + [(20, "ab c3 c3 dd", ""), (10, None, ""), (21, "?!", ""), (22, None, "")]
    items += [(30, items[0][1], ""), (30, items[0][1], "")]
    docs = [(i, say(rng.choice([3, 40, 600])), "x", "y", "z") for i in range(40)]
    docs += [(100 + i, say(50) + "(" + items[i][1].upper().replace("É", "é") + ")" + say(300), "x", None, "z") for i in range(12)]
    docs += [(200, None, "", "", ""), (201, "", "", "", ""), (None, items[3][1], "", "", ""), (None, items[4][1], "", "", ""), (100, docs[40][1], "x", "y", "z")]
    return docs, items


@pytest.mark.parametrize("most", [4_000_000, 0])
def test_hits_match_a_plain_search(spark, made_up, monkeypatch, most):
    monkeypatch.setattr(contamination, "MOST_BROADCAST", most)
    docs, items = made_up
    got = mark_contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(docs) and got[0].__fields__ == ["doc_id", "text", "code", "n_words", "hits", "items"]
    assert {(r.doc_id, r.text): (r.n_words, r.hits, r["items"]) for r in got} == expected(docs, items)


def test_removal(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"«Keep» this: {item.title()}! And this.", "h", "c", "i"), (2, " Clean.\n", "h", "c", "i"), (3, None, "h", "c", "i")], DOCS)
    items = spark.createDataFrame([(1, item, "")], ITEMS)
    left = remove_contamination(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: "«Keep» this: And this.", 2: " Clean.\n", 3: None}
    assert {r.doc_id for r in remove_contamination(docs, items, whole_documents=True).collect()} == {2, 3}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "", "")], DOCS), spark.createDataFrame([(1, "a b", "")], ITEMS)
    assert mark_contamination(docs.limit(0), items).count() == 0
    assert [(r.n_words, r.hits) for r in mark_contamination(docs, items.limit(0)).collect()] == [(2, [])]
