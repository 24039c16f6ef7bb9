"""Removed lines compared with a comparison of all lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import (
    BITS_PER_EDIT,
    MAX_EDITS,
    changed_bits,
    drop_repeated_lines,
    neighbours,
    pieces,
    segment_codes,
    sketch,
    wide_sketch,
    window_places,
)

SCHEMA = "doc_id long, text string, n_lines string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(rows, edits, shortest):
    seen, out = [], {}
    for doc_id, text, _ in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            near = any(
                line == s or min(len(line), len(s)) >= shortest and abs(len(line) - len(s)) <= edits and distance(line, s) <= edits
                for s in seen
            )
            if not line.strip() or not near:
                kept.append(line)
            if line.strip():
                seen.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("edits", [1, 3])
def test_kept_lines_equal_a_comparison_of_all_lines(spark, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choice("abé𝒜 ") for _ in range(n)) for n in (3, 9, 10, 11, 12, 13, 17, 30, 400)]

    def made_up_line():
        line = list(rng.choice(base))
        for _ in range(rng.randint(0, edits + 1)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "ab"])
        return "".join(line) or "z"

    texts = [None, "", "\n\n", " \n \t", *("\n".join(made_up_line() for _ in range(rng.randint(1, 6))) for _ in range(40))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), edits, shortest=10).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, edits, 10)
    assert sum(r.n_removed for r in got) == sum(r.n_lines - len(r.text.split("\n")) * 1 for r in got if r.text) + sum(
        r.n_lines for r in got if r.text == "" and r.n_removed
    )


def test_a_changed_word_counts_in_long_lines_only(spark):
    long = "the harbour office keeps a list of all boats that came in during the night and of the goods they carried, " * 2
    rows = [(1, f"{long}\nroom 12 opens at 9 today"), (2, f"{long.replace('boats', 'ships', 1)}\nroom 34 opens at 9 today\nroom 12 opens at 9 today.")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "room 34 opens at 9 today"}


def test_by_default_the_shorter_line_decides_how_many_edits_count(spark):
    rng = random.Random(8)
    lines = []
    for size in [*range(18, 24), *range(37, 44), *range(57, 64), *range(77, 84), *range(97, 107), 119, 121, 700]:
        line = [rng.choice("abé𝒜 ") for _ in range(size)]
        lines.append("".join(line))
        for _ in range(8):
            other = line.copy()
            for _ in range(rng.randint(1, 6)):
                at = rng.randrange(len(other))
                other[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            lines.append("".join(other))
    rng.shuffle(lines)
    kept = [
        b for i, b in enumerate(lines)
        if not any(a == b or abs(len(a) - len(b)) < 6 and distance(a, b) <= min(5, min(len(a), len(b)) // 20) for a in lines[:i])
    ]
    got = drop_repeated_lines(spark.createDataFrame(enumerate(lines), "doc_id long, text string").repartition(3)).collect()
    assert [r.text for r in sorted(got) if not r.n_removed] == kept


def test_repeated_rows_null_ids_and_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "one", ""), (3, "one\ntwo", ""), (3, "one\ntwo", ""), (4, "two\nthree", None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("3", "two"), ("3", "two"), ("4", "three"), ("None", "one")]


def test_lines_with_a_common_opening(spark):
    rng = random.Random(6)
    # Made-up log lines.
    opening = "2024-03-04 INFO [worker] finished the nightly job, result: "
    lines = [opening + "".join(rng.choice("abcdefgh") for _ in range(rng.choice([0, 3, 12, 40, 90]))) + rng.choice(["", " (all went well, nothing to do)"]) for _ in range(150)]
    for _ in range(60):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(1, 5)):
            line[rng.randrange(len(line))] = rng.choice(["", "x", "yz"])
        lines.append("".join(line))
    kept = [
        b for i, b in enumerate(lines)
        if not any(a == b or abs(len(a) - len(b)) < 6 and distance(a, b) <= min(5, min(len(a), len(b)) // 20) for a in lines[:i])
    ]
    got = drop_repeated_lines(spark.createDataFrame(enumerate(lines), "doc_id long, text string").repartition(3)).collect()
    assert [r.text for r in sorted(got) if not r.n_removed] == kept


def test_columns_named_like_those_inside(spark):
    names = ["removed", "_lines", "text_key", "line", "row", "code", "n_lines", "line_no", "origin", "_doc_id"]
    docs = spark.createDataFrame([(1, "a\nb", *names), (2, "b", *names)], ["doc_id", "text", *names])
    got = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.removed, r["_lines"], r.n_lines, r.n_removed) for r in got] == [("a\nb", "removed", "_lines", 2, 0), ("", "removed", "_lines", 1, 1)]


def test_places_of_windows_meet_after_any_move():
    for move in range(12):
        places = window_places(move)
        assert {abs(a - b) for a in places for b in places} >= set(range(move + 1))


def test_long_lines_have_few_codes(spark):
    rng = random.Random(4)
    lines = [(i, "".join(rng.choice("abcdefgh ") for _ in range(100 + 9 * i))) for i in range(60)]
    codes = segment_codes(spark.createDataFrame(lines, "line_key long, line string"), None, 20)
    # 12 windows, and again for the few lines that are also cut like shorter ones.
    assert codes.count() <= 14 * len(lines)


def test_wide_sketches_keep_near_lines_and_tell_changed_words(spark):
    rng = random.Random(9)

    def made_up_word():
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyzé𝒜") for _ in range(7))

    rows = []
    for _ in range(60):
        words = [made_up_word() for _ in range(50)]
        line, other = list(" ".join(words)), words.copy()
        for at in (5, 20, 40):
            other[at] = made_up_word()
        for _ in range(MAX_EDITS):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        rows.append((" ".join(words), "".join(line), " ".join(other)))
    made = spark.createDataFrame(rows, "line string, near string, far string")
    sketches = made.select(*(wide_sketch(neighbours(c)).alias(c) for c in made.columns))
    got = sketches.select(changed_bits("line", "near").alias("near"), changed_bits("line", "far").alias("far")).agg(F.max("near"), F.min("far")).first()
    assert got[0] <= BITS_PER_EDIT * MAX_EDITS < got[1]


def test_texts_are_read_six_times(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    line = "the harbour office keeps a list of all boats that came in"
    rows = [(1, line), (2, f"{line}\nanother line"), (3, line.replace("boats", "boat")), (4, None), (5, "another line")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: line, 2: "another line", 3: "", 4: None, 5: ""}
    assert reads.value <= 6 * len(rows)


def test_an_edit_changes_few_pieces_of_a_line(spark):
    rng = random.Random(3)
    rows = [("", "a"), ("a", "𝒜"), ("abc", "abc𝒜"), ("ab𝒜", "abx"), ("x𝒜y", "xy"), ("a b", "ab"), ("a.", "a")]
    for size in (1, 2, 40, 300) * 50:
        line = [rng.choice("abé𝒜€. 7") for _ in range(size)]
        other = line.copy()
        at = rng.randrange(size)
        other[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "𝒞", "ß", " "])
        rows.append(("".join(line), "".join(other)))
    made = spark.createDataFrame(rows, "a string, b string")
    changed = F.bit_count(sketch(pieces("a")).bitwiseXOR(sketch(pieces("b"))))
    assert made.agg(F.max(changed)).first()[0] <= BITS_PER_EDIT
