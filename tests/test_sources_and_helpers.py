"""Reading CSV files from storage, keyed merges, general pivots and pooled rankings."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from airpanel.operators import analytics
from airpanel.operators.joins import merge
from airpanel.sources.csv_files import extract, read_city_day_csv, read_upload_files
from tests.builders import annual_rows


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_city_day_csv_by_header_name(spark, scratch):
    # Made-up city-day export for the test, with quoted names and missing-value tokens.
    _write(scratch, "city_day.csv", (
        "Date,City,AQI,PM2.5,PM10,NO2\n"
        '2023-01-01,"Foo, East",101.5,40.1,60.2,30.0\n'
        "2023-01-02,Bar,NA,,NaN,12.0\n"
        "2023-01-02,Bar,77.0,1,2,3\n"
    ))
    parsed = read_city_day_csv(spark, f"{scratch}/city_day.csv")
    got = sorted((tuple(r) for r in parsed.rows.collect()), key=repr)
    assert got == sorted([
        ("Bar", dt.date(2023, 1, 2), None, None, None, 12.0),
        ("Bar", dt.date(2023, 1, 2), 77.0, 1.0, 2.0, 3.0),
        ("Foo, East", dt.date(2023, 1, 1), 101.5, 40.1, 60.2, 30.0),
    ], key=repr)
    rows, nulls, dups = extract(spark, f"{scratch}/city_day.csv")
    assert (rows.count(), nulls, dups) == (3, 1, 1)


def test_extract_rejects_bad_rows(spark, scratch):
    _write(scratch, "bad.csv", "City,Date,AQI,PM2.5,PM10,NO2\nFoo,2023-02-30,1,2,3,4\n")
    with pytest.raises(ValueError):
        extract(spark, f"{scratch}/bad.csv")


def test_upload_files_each_by_its_own_header(spark, scratch):
    # Made-up upload files for the test: different column orders, a byte-order mark, CRLF endings.
    _write(scratch, "a.csv", "﻿City,Date,AQI,PM2.5,PM10,NO2\r\nFoo,2023-01-01,10,1,2,3\r\n")
    _write(scratch, "b.csv", "Date,City,AQI,PM2.5,PM10,NO2,Remarks\n2023-01-02,Bar,20,1,2,3,ok\n2023-13-01,Bar,1,1,1,1,x\n")
    parsed = read_upload_files(spark, scratch)
    got = sorted((r.city, r.reading_date, r.aqi) for r in parsed.rows.collect())
    assert got == [("Bar", dt.date(2023, 1, 2), 20.0), ("Foo", dt.date(2023, 1, 1), 10.0)]
    assert [r.line for r in parsed.bad_lines.collect()] == ["2023-13-01,Bar,1,1,1,1,x"]


def test_merge_null_safe_and_plain(spark):
    left = spark.createDataFrame([("A", 1), (None, 2)], "k string, a int")
    right = spark.createDataFrame([("A", 10), (None, 20)], "k string, b int")
    plain = sorted(tuple(r) for r in merge(left, right, "k").collect())
    assert plain == [("A", 1, 10)]
    safe = sorted(merge(left, right, "k", null_safe=True).collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in safe] == [("A", 1, 10), (None, 2, 20)]


def test_general_pivot(spark):
    df = spark.createDataFrame(
        [("A", "Winter", 10.0), ("A", "Winter", 20.0), ("A", "Spring", 5.0), ("B", "Spring", 1.0)],
        "city string, season string, v double",
    )
    got = {r.city: (r.Winter, r.Spring, r.Monsoon) for r in analytics.pivot(df, "city", "season", "v", ["Winter", "Spring", "Monsoon"]).collect()}
    assert got == {"A": (15.0, 5.0, None), "B": (None, 1.0, None)}


def test_pooled_rankings_over_all_years(spark):
    annual = annual_rows(spark, [("A", 2022, 100.0), ("A", 2023, 50.0), ("B", 2023, 80.0)])
    ranks = {(r.city, r.year): r.rank for r in analytics.annual_rank(annual, within=()).collect()}
    assert ranks == {("A", 2022): 1, ("B", 2023): 2, ("A", 2023): 3}
    labels = {(r.city, r.year): (r.nat_avg, r.vs_nat) for r in analytics.versus_national(annual, within=()).collect()}
    assert labels == {("A", 2022): (76.7, "Above"), ("A", 2023): (76.7, "Below"), ("B", 2023): (76.7, "Above")}
    quart = {(r.city, r.year): r.quartile for r in analytics.annual_quartile(annual, within=()).collect()}
    assert quart == {("A", 2023): 1, ("B", 2023): 2, ("A", 2022): 3}
