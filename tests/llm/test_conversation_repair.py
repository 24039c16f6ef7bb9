"""Repairs compared with a search over whole edit strings."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string, cost string"
SPACE = " \t\n\v\f\r"
GOOD = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Keep for each last role the least (cost, letters, lines) of all edits up to each turn."""
    inserted = lambda ways: [
        (last_to, (cost + 3, edits + "I", (*lines, name + ":")))
        for last, (cost, edits, lines) in ways
        for last_to, name in (("u", "user"), ("a", "assistant"))
        if last_to in GOOD[last]
    ]
    ways = [("", (0, "", ()))]
    for (role, text), fault in zip(rows, faults(rows), strict=True):
        once = inserted(ways)
        after = []
        for last, (cost, edits, lines) in ways + once + inserted(once):
            after.append((last, (cost + 4, edits + "D", lines)))
            if fault in ("blank", "duplicate"):
                continue
            more = 3 * (fault == "truncated")
            options = [("K", role, role[:1], 0), ("R", "user", "u", 3), ("R", "assistant", "a", 3)]
            after += [(i, (cost + price + more, edits + e, (*lines, f"{r}:{text}"))) for e, r, i, price in options if i and i in GOOD[last]]
        ways = [(last, min(w for at, w in after if at == last)) for last in {at for at, _ in after}]
    once = inserted(ways)
    return min(way for last, way in ways + once + inserted(once) if last in ("", "a"))


def expected(conv_id, turns):
    rows = [(" " if r is None else r, " " if t is None else t) for _, r, t in turns]
    cost, audit, lines = cheapest(rows)
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(rows)]
    found = faults(rows)
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (conv_id, gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


@pytest.fixture(scope="module")
def made_up():
    """Made-up chats: random roles and texts, with every fault."""
    rng, chats = random.Random(8), {}
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    for conv_id in range(250):
        n = rng.choice([1, 2, 3, 5, 8, 13, 40])
        numbers = sorted(rng.sample(range(2 * n), n))
        texts = ["Yes.", "No!", "cut off", "end? \n", "", " \t", None] + [f"Turn {i}." for i in range(9)]
        chats[conv_id] = [(number, rng.choice(roles), rng.choice(texts)) for number in numbers]
    chats[250] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)]
    chats[251] = [(None, "system", "Be kind.")]
    return chats


def frame(spark, chats):
    rows = [(conv_id, *turn, "x", "y") for conv_id, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_report_matches_whole_search(spark, made_up):
    every = spark.range(-1, 252).select(F.col("id").alias("conv_id")).union(spark.sql("SELECT cast(null AS long)"))
    got = {r.conv_id: tuple(r) for r in report_repairs(frame(spark, made_up), every).collect()}
    nothing = (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert got == {None: (None, *nothing), -1: (-1, *nothing)} | {c: expected(c, turns) for c, turns in made_up.items()}


def test_blocks_change_nothing(spark, made_up):
    turns = frame(spark, made_up)
    audits = {}
    for block in (3, 4096):
        rows = repair_conversations(turns, block).orderBy("conv_id", "step").select("conv_id", "edit", "new_role", "text", "cost").collect()
        audits[block] = rows
    assert audits[3] == audits[4096]


def test_odd_turns(spark):
    rows = [(None, None, "user", "Hi."), (None, None, "user", "Hi."), (1, 2, "user", "b."), (1, 2, "assistant", "a."), (1, 2, "user", "b.")]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    got = {r.conv_id: (r.gaps, r.duplicate, r.illegal, r.audit) for r in report_repairs(docs, docs).collect()}
    assert got == {None: (0, 1, 1, "KDI"), 1: (0, 1, 1, "IKKDI")}
    assert report_repairs(docs.limit(0), docs.limit(0)).count() == 0
