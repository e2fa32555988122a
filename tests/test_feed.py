"""Parsing uploaded CSV lines, checked against a line-by-line Python parser."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from airpanel.sources import feed
from airpanel.sources.tables import FEED_LINES_SCHEMA, read_feed_lines

NULLS = {"", "NA", "NaN", "nan", "N/A", "null", "None"}
WANTED = {"City": "city", "Date": "reading_date", "AQI": "aqi", "PM2.5": "pm25", "PM10": "pm10", "NO2": "no2"}


def _split(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        t = f.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"')
        out.append(t.strip(" "))
    return out


def _date(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        raise ValueError(text)
    return dt.date.fromisoformat(text)


def brute_force(lines):
    """Parse (file_name, line_no, line) triples the slow, obvious way."""
    files = defaultdict(dict)
    for f, n, line in lines:
        files[f][n] = line
    parsed, bad = [], []
    for f, body in files.items():
        header = None
        if 1 in body:
            header = _split(body[1].removesuffix("\r").removeprefix("﻿"))
        for n in sorted(k for k in body if k > 1):
            text = body[n].removesuffix("\r")
            if text == "":
                continue
            fields = _split(text)
            if header is None or len(fields) != len(header):
                bad.append((f, n, body[n]))
                continue
            vals = {}
            for name, out in WANTED.items():
                v = fields[header.index(name)] if name in header else None
                vals[out] = None if v is None or v in NULLS else v
            try:
                day = None if vals["reading_date"] is None else _date(vals["reading_date"])
                nums = {}
                for m in ("aqi", "pm25", "pm10", "no2"):
                    v = vals[m]
                    if v is not None and not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v):
                        raise ValueError(v)
                    nums[m] = None if v is None else float(v)
            except ValueError:
                bad.append((f, n, body[n]))
                continue
            parsed.append((f, n, vals["city"], day, nums["aqi"], nums["pm25"], nums["pm10"], nums["no2"]))
    return parsed, bad


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_parser_matches_brute_force(spark, data_root, sample):
    table = pq.read_table(f"{data_root}/{sample}/feed_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    want_rows, want_bad = brute_force(lines)
    got = feed.parse_feed(read_feed_lines(spark, f"{data_root}/{sample}"))
    got_rows = [tuple(r) for r in got.rows.collect()]
    got_bad = [tuple(r) for r in got.bad_lines.collect()]
    assert Counter(got_rows) == Counter(want_rows)
    assert Counter(got_bad) == Counter(want_bad)


def test_odd_headers_quotes_and_tokens(spark):
    # Made-up upload files for the test: a byte-order mark, Date-first order,
    # an extra Remarks column, quoted names, carriage returns and bad lines.
    rows = [
        ("a.csv", 1, "﻿City,Date,AQI,PM2.5,PM10,NO2\r"),
        ("a.csv", 2, '"Foo, ""East""",2023-01-01, 12.5 ,NA,N/A,-3.0\r'),
        ("a.csv", 3, "Foo,2023-02-30,1,2,3,4"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "Foo,2023-01-02,12..4,1,2,3"),
        ("a.csv", 6, "Foo,2023-01-03,1,2,3"),
        ("b.csv", 1, "Date,City,AQI,PM2.5,PM10,NO2,Remarks"),
        ("b.csv", 2, "2023-03-04,  Bar City ,None,null,,nan,calibration"),
        ("b.csv", 3, "NaN,Bar,7,8,9,10,partial day"),
        ("b.csv", 4, "04/03/2023,Bar,7,8,9,10,x"),
        ("b.csv", 5, "2023-03-04,  Bar City ,None,null,,nan,calibration"),
        ("c.csv", 1, "City,Date,AQI,PM2.5,PM10,NO2"),
    ]
    lines = spark.createDataFrame(rows, FEED_LINES_SCHEMA)
    parsed = feed.parse_feed(lines)
    got = sorted(tuple(r) for r in parsed.rows.collect())
    assert got == [
        ("a.csv", 2, 'Foo, "East"', dt.date(2023, 1, 1), 12.5, None, None, -3.0),
        ("b.csv", 2, "Bar City", dt.date(2023, 3, 4), None, None, None, None),
        ("b.csv", 3, "Bar", None, 7.0, 8.0, 9.0, 10.0),
        ("b.csv", 5, "Bar City", dt.date(2023, 3, 4), None, None, None, None),
    ]
    assert sorted((r.file_name, r.line_no) for r in parsed.bad_lines.collect()) == [
        ("a.csv", 3), ("a.csv", 5), ("a.csv", 6), ("b.csv", 4),
    ]
    report = {r.file_name: r for r in feed.feed_file_report(lines).collect()}
    a, b, c = report["a.csv"], report["b.csv"], report["c.csv"]
    assert (a.data_lines, a.parsed, a.bad, a.null_aqi, a.repeated_lines) == (4, 1, 3, 0, 0)
    assert (b.data_lines, b.parsed, b.bad, b.null_aqi, b.repeated_lines) == (4, 3, 1, 2, 1)
    assert (b.first_date, b.last_date) == (dt.date(2023, 3, 4), dt.date(2023, 3, 4))
    assert (c.data_lines, c.parsed, c.bad, c.first_date) == (0, 0, 0, None)


def test_every_data_line_lands_once(spark, data_root):
    lines = read_feed_lines(spark, f"{data_root}/sf0.01")
    parsed = feed.parse_feed(lines)
    report = feed.feed_file_report(lines).agg({"data_lines": "sum", "parsed": "sum", "bad": "sum"}).first()
    assert report["sum(parsed)"] + report["sum(bad)"] == report["sum(data_lines)"]
    assert parsed.rows.count() == report["sum(parsed)"]
    assert parsed.bad_lines.count() == report["sum(bad)"]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_file_report_matches_brute_force(spark, data_root, sample):
    table = pq.read_table(f"{data_root}/{sample}/feed_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    parsed, bad = brute_force(lines)
    want = {}
    by_file = defaultdict(list)
    for f, n, line in lines:
        by_file[f].append((n, line))
    for f, items in by_file.items():
        texts = [line.removesuffix("\r") for n, line in sorted(items) if n > 1]
        data = [t for t in texts if t != ""]
        rows = [r for r in parsed if r[0] == f]
        dates = [r[3] for r in rows if r[3] is not None]
        want[f] = (
            len(data), len(rows), sum(1 for b in bad if b[0] == f), sum(1 for r in rows if r[4] is None),
            len(data) - len(set(data)), min(dates) if dates else None, max(dates) if dates else None,
        )
    got = {r.file_name: tuple(r)[1:] for r in feed.feed_file_report(read_feed_lines(spark, f"{data_root}/{sample}")).collect()}
    assert got == want
