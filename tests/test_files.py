"""File formats: tab-separated edges and ranks, text lines, ordered ride logs."""

from __future__ import annotations

import os

from tidewater.operators import graph
from tidewater.plans import rides as ride_jobs
from tidewater.sources import ride_log, text_files


def test_edges_and_ranks_round_trip(spark, data_root, scratch_dir):
    edges = spark.read.parquet(f"{data_root}/sf0.001/graph_edges.parquet")
    path = os.path.join(scratch_dir, "edges")
    edges.write.option("sep", "\t").csv(path)
    back = text_files.read_edges(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, edges.collect()))
    ranks = graph.weighted_pagerank(back, 3)
    out = os.path.join(scratch_dir, "ranks")
    text_files.write_ranks(ranks, out)
    assert sorted(map(tuple, text_files.read_ranks(spark, out).collect())) == sorted(map(tuple, ranks.collect()))


def test_lines_round_trip(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet").filter("line NOT LIKE '%\\n%'")
    path = os.path.join(scratch_dir, "lines")
    text_files.write_lines(lines, "line", path)
    back = text_files.read_lines(spark, path)
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())


def test_ordered_ride_log_replays_in_order(spark, data_root, scratch_dir):
    log = ride_jobs.trips_to_ride_log(spark, f"{data_root}/sf0.001")
    path = os.path.join(scratch_dir, "log")
    ride_log.write_ordered_ride_log(log, path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    texts = []
    for name in files:
        with open(os.path.join(path, name)) as f:
            texts += f.read().splitlines()
    expected = [r.line for r in log.orderBy("seq").select(ride_log.format_ride_lines(log).alias("line")).collect()]
    assert texts == expected
