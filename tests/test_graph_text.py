"""Graph and text operators on small hand-made inputs."""

from __future__ import annotations

import pytest

from tidewater.operators import graph, text

EDGES = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0)]


def test_normalized_probabilities(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    got = {(r.src, r.dst): r.probability for r in graph.normalize_edges(edges).collect()}
    assert got == {("a", "b"): 0.75, ("a", "c"): 0.25, ("b", "c"): 1.0, ("c", "a"): 1.0}


def test_one_round_of_pagerank(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    ranks = {r.id: r.rank for r in graph.weighted_pagerank(edges, 1).collect()}
    assert ranks == pytest.approx({"a": 0.333333, "b": 0.2625, "c": 0.404167}, abs=1e-6)


def test_dangling_and_zero_weight_rank_is_spread(spark):
    edges = spark.createDataFrame(
        [("a", "b", 1.0), ("a", "b", 1.0), ("b", "c", 0.0), ("c", "c", 2.0), ("d", "a", 1.0)],
        "src string, dst string, weight double",
    )
    ranks = {r.id: r.rank for r in graph.weighted_pagerank(edges, 7, checkpoint_every=2).collect()}
    assert set(ranks) == {"a", "b", "c", "d"}
    assert sum(ranks.values()) == pytest.approx(1.0)


def test_word_count_of_three_lines(spark):
    lines = ["Rain; rain! It's rain--all day:", "'day' after day, it rains", "(all) IT takes..."]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_id bigint, line string")
    counts = {r.word: r.cnt for r in text.word_count(df).collect()}
    assert counts == {"rain": 3, "it": 3, "s": 1, "all": 2, "day": 3, "after": 1, "rains": 1, "takes": 1}


def test_unicode_letters_separate_words(spark):
    df = spark.createDataFrame([(1, "École ÉCOLE snake_case"), (2, "   ")], "line_id bigint, line string")
    counts = {r.word: r.cnt for r in text.word_count(df).collect()}
    assert counts == {"cole": 2, "snake_case": 1}


def test_integer_lines(spark):
    raw = ["12", "11", "10", "09", "08", "-3", "+7", " 7", "1e3", "4.0", "2147483648", "-2147483648", "", "x"]
    df = spark.createDataFrame(list(enumerate(raw, 1)), "line_id bigint, line string")
    got = [(r.value, r.text) for r in text.integer_lines(df).orderBy("line_id").collect()]
    assert got == [(12, "12"), (11, "11"), (10, "10"), (9, "9"), (8, "8"), (-3, "-3"), (7, "7"), (-2147483648, "-2147483648")]


def test_truncation_to_int_saturates(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.numbers import truncate_to_int

    df = spark.createDataFrame([(1.9,), (-1.9,), (3e12,), (-3e12,), (float("nan"),), (None,)], "x double")
    got = [r.v for r in df.select(truncate_to_int(F.col("x")).alias("v")).collect()]
    assert got == [1, -1, 2147483647, -2147483648, None, None]
