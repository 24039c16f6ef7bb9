"""Language identification on made-up texts of two languages."""

from __future__ import annotations

import random
from collections import Counter

from tidewater.llm.language_id import _grams, _ranked, identify_languages, learn_profiles

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"xa": ["ka", "lo", "mi", "äu"], "xb": ["str", "ing", "oth", "ed"]}


def made_up_texts(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts_are_recognized(spark):
    rng = random.Random(1)
    rows = [(i, made_up_texts(rng, lang, rng.randint(5, 400)), lang, None) for i in range(200) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = learn_profiles(docs.filter("doc_id < 100"))
    odd = spark.createDataFrame([(1000, None, "xa", ""), (1001, "12 - 34 !", "xa", ""), (1002, "", None, ""), (1003, "字" * 9, None, "")], SCHEMA)
    got = identify_languages(docs.filter("doc_id >= 100").union(odd), profiles).collect()
    known = [r for r in got if r.doc_id < 1000]
    assert sum(r.lang_pred == r.lang for r in known) == len(known) == 200
    assert {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id > 999} == {
        1000: ("und", 0.0), 1001: ("und", 0.0), 1002: ("und", 0.0), 1003: ("xa", 0.0),
    }
    nothing = identify_languages(docs, learn_profiles(docs.filter("false"))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"]


def test_grams_equal_a_plain_count():
    text = "Ab-a  bBé\n𝒜b 1c"
    plain = Counter()
    for word in ["ab", "a", "bbé", "𝒜b", "c"]:
        edged = f"|{word}|"
        plain.update(word)
        plain.update(edged[i : i + 2] for i in range(len(edged) - 1))
        plain.update(edged[i : i + 3] for i in range(len(edged) - 2))
    assert sorted(Counter(_grams(text).tolist()).values()) == sorted(plain.values())
    assert len(_ranked(_grams(text), 7)) == 7
