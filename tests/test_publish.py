"""Publishing: reruns replace, views follow tables, exports read back equal."""

from __future__ import annotations

import glob
import json
import os

from airpanel.operators import rollups
from airpanel.operators.enrich import daily_table
from airpanel.sources.tables import read_readings
from tests.rows import diff


def _annual(spark, data_root):
    src = read_readings(spark, f"{data_root}/sf0.001")
    return rollups.annual_summary(rollups.monthly_summary(daily_table(src)))


def test_command_line_show_and_publish(spark, data_root, scratch, capsys):
    from airpanel.__main__ import main

    main(["show", "top_cities", "--tables", f"{data_root}/sf0.001", "--rows", "3"])
    shown = capsys.readouterr().out
    assert "annual_avg_aqi" in shown and shown.count("\n") >= 5
    main(["publish", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/pub"])
    assert "RunReport" in capsys.readouterr().out
    assert spark.table("aqi_annual").count() > 0
