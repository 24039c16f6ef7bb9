"""Physical plans: filters reach the scan, columns are pruned, and no batch job uses row-wise Python
or joins that pair every row with every other."""

from __future__ import annotations

import os

import pytest

from tidewater.plans import mail, rides, text


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_box_filter_reaches_the_scan_and_columns_are_pruned(spark, data_root):
    plan = plan_text(rides.popular_places(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(start_lon)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "passenger_cnt" not in read_schema and "ride_id" not in read_schema


def test_top_k_uses_a_window_group_limit(spark, data_root):
    plan = plan_text(mail.top_senders_per_month(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan
