"""Personal data compared with a plain reading of the rules; all of it is made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import personal_data
from tidewater.llm.personal_data import find_personal_data, trusted_contexts

SCHEMA = "doc_id long, text string, base string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_the_rules(text):
    found = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub(r"[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_base_spans_follow_the_rules(spark):
    rng = random.Random(6)
    parts = [
        "a.b@mail.example.com", "x@y.z", "@", "_", ".", "..", "+", "-", " ", "  ", "\n", "é", "𝒜", "(", ")", "%", "a@b.c_d@e.f", "1.2.3.4",
        "001.02.255.0", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "5", "12", "0000000000000", "+1 (462) 555-7216", "+49 30 1234567", "word",
    ]
    texts = [None, "", "7" * 3000, "1 " * 3000, "a" * 3000, "1." * 2000, "+1" * 2000, "a@" * 2000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    got = find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert [(s.start, s.rank, s.end, s.kind) for s in r.base] == by_the_rules(texts[r.doc_id]), texts[r.doc_id][:200]
        assert all(texts[r.doc_id][s.start : s.end] == s.value for s in r.base)


def test_contexts_find_unseen_identifiers(spark):
    texts = [f"Please write to: user{i}@example.org today, room {i}" for i in range(30)]
    texts += ["Please write to: bob9(at)example.org today", "We moved to room 12 and 30 of 40 came", "write to room 5"]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [(s.kind, s.value) for s in got[30].added] == [("email", "bob9(at)example.org")]
    assert not any(r.added for i, r in got.items() if i != 30)
    assert all(len(got[i].base) == 1 for i in range(30))


def test_numbers_of_several_words_are_different_instances(spark):
    texts = [f"Call the office on +1 ({200 + i}) 555-{7000 + i} after noon" for i in range(9)] + ["Call the office on 555x7235 after noon"]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [(s.kind, s.value) for s in got[9].added] == [("phone", "555x7235")]
    assert not any(r.added for i, r in got.items() if i != 9)


def test_contexts_reach_over_earlier_identifiers(spark):
    texts = [f"staff {i} mail user{i}@example.org" for i in range(20)] + ["staff 77 mail bob9(at)example.org"]
    texts += ["all of: " + " ".join(f"m{i}{k}@example.org" for k in range(6)) for i in range(5)] + ["all of: a@example.org b@example.org eve@localhost"]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    found = {i: [(s.kind, s.value) for s in r.added] for i, r in got.items() if r.added}
    assert found == {20: [("email", "bob9(at)example.org")], 26: [("email", "eve@localhost")]}


def test_random_strings_are_secrets_in_trusted_contexts(spark):
    # Random strings made for the test.
    rng = random.Random(8)
    keys = ["a1" + "".join(rng.choices("0123456789abcdef", k=38)) for _ in range(30)]
    texts = [f'const token = "{k}"; // line {i}' for i, k in enumerate(keys[:12])] + ['const token = "short-7"; // line 5']
    texts += [f"see commit {k} for details" for k in keys[12:22]] + [f"unlike {w} {keys[22]} once" for w in "ab"]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert {i: [(s.kind, s.rank, s.value) for s in r.added] for i, r in got.items() if r.added} == {
        i: [("secret", 4, v)] for i, v in enumerate([*keys[:12], "short-7"])
    }
    assert not any(r.base for r in got.values())


def scored_in_turn(mentions):
    """Trusted pairs by plain loops over contexts and instances."""
    edges = {}
    for context, value, kind in mentions:
        edges.setdefault(context, {}).setdefault(value, set()).add(kind)
    seeds = {(v, max(filter(None, kinds))): 1.0 for group in edges.values() for v, kinds in group.items() if any(kinds)}
    worth = seeds
    for _ in range(personal_data.ROUNDS):
        scores = {}
        for context, group in edges.items():
            for kind in ("email", "phone"):
                known = [worth[v, kind] for v in group if (v, kind) in worth]
                if len(known) >= personal_data.TRUSTED_INSTANCES and sum(known) / len(group) >= personal_data.TRUSTED_SCORE:
                    scores[context, kind] = sum(known) / len(group)
        worth = dict(seeds)
        for (context, kind), score in scores.items():
            for v in edges[context]:
                worth[v, kind] = max(worth.get((v, kind), 0), score)
    return set(scores)


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_equal_plain_loops(spark, seed):
    rng = random.Random(seed)
    mentions = []
    for c in range(40):
        for v in rng.sample(range(60), rng.randint(3, 30)):
            # Low numbers are mostly emails, so that their contexts can spread trust to each other.
            v = v % 25 if c % 2 else v
            mentions.append((f"c{c}", f"v{v}", "email" if v < 22 and v % 11 else "phone" if v > 50 else None))
    got = trusted_contexts(spark.createDataFrame(mentions, "context string, value string, kind string")).collect()
    expected = scored_in_turn(mentions)
    assert expected and {(r.context, r.kind) for r in got} == expected


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
