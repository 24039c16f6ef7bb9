"""Laws the jobs promise, checked on the small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle_check import compare
from tidewater.operators import rides as ride_ops
from tidewater.plans import graph, mail, rides, text
from tidewater.plans.oracle import reference_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranks_sum_to_one(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert graph.weighted_pagerank(spark, d).agg(F.sum("rank")).first()[0] == pytest.approx(1.0)
    assert mail.mail_reply_pagerank(spark, d).agg(F.sum("rank")).first()[0] == pytest.approx(1.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_words_and_sequences(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = text.word_count(spark, d)
    assert counts.filter(F.col("word") != F.lower("word")).count() == 0
    log = rides.ride_log_replay_order(spark, d)
    n = log.count()
    assert log.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first() == (1, n, n)


def test_topic_places_with_threshold_one_match_their_sql(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sql = reference_sql()["popular_places_from_topic"].replace("HAVING count(*) >= 20", "HAVING count(*) >= 1")
    parsed = rides.ride_log_parse(spark, d).select(*ride_ops.RIDE_COLUMNS)
    ok, message = compare(ride_ops.popular_places(parsed, cleanse=False, min_count=1), sql, d)
    assert ok, message


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_messages_parse_back_to_the_kept_rows(spark, data_root, folder):
    from tidewater.sources import ride_log

    d = os.path.join(data_root, folder)
    messages = rides.ride_cleansing_to_topic(spark, d)
    assert messages.filter(F.col("message_key").isNotNull()).count() == 0
    parsed = ride_log.parse_ride_lines(messages.select(F.lit(0).cast("long").alias("line_id"), F.col("value").alias("line")))
    back = ride_log.valid_rows(parsed, ride_ops.RIDE_COLUMNS)
    assert parsed.filter(F.col("error").isNotNull()).count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rides.ride_cleansing(spark, d).collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_exported_lines_parse_back_to_their_rows(spark, data_root, folder):
    from tidewater.sources import ride_log

    d = os.path.join(data_root, folder)
    exported = rides.ride_filtering_export(spark, d)
    parsed = ride_log.valid_rows(ride_log.parse_ride_lines(exported), ride_log.PARSED_COLUMNS)
    original = ride_ops.cleanse_rides(rides.ride_log_parse(spark, d))
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, original.collect()))
