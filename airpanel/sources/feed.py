"""Parsing uploaded city-day CSV files that arrive as one row per line.

Each upload file holds one city and one month.  Its first line is a header
naming the columns; the column order can differ between files and extra
columns may follow.  Parsing is done entirely with Spark expressions:

* the header of each file is split once and the position of every wanted
  column is looked up by name, then joined to the file's data lines;
* a line is split on commas outside double quotes, enclosing quotes are
  removed and doubled quotes become one, and fields are trimmed;
* missing-value tokens become null, dates must be real ``yyyy-MM-dd``
  dates and measures plain decimal numbers.

A line that fails any check, or whose field count differs from its
header's, is set aside with its file and line number instead of being
parsed, so every data line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.operators.joins import stored_lookup

# Header names of the wanted columns and the output column each becomes.
FEED_COLUMNS = {
    "City": "city",
    "Date": "reading_date",
    "AQI": "aqi",
    "PM2.5": "pm25",
    "PM10": "pm10",
    "NO2": "no2",
}
FEED_MEASURES = ["aqi", "pm25", "pm10", "no2"]

# Field texts (after trimming) that stand for a missing value.
NULL_TOKENS = ["", "NA", "NaN", "nan", "N/A", "null", "None"]

# A field and the comma after it, read from left to right; commas inside double quotes belong to the field.
_FIELD = '((?:[^",]++|"[^"]*+")*+),'
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

PARSED_COLUMNS = ["file_name", "line_no", "city", "reading_date", "aqi", "pm25", "pm10", "no2"]


@dataclass
class ParsedFeed:
    """The two outputs of parsing: typed rows and quarantined lines."""

    rows: DataFrame
    bad_lines: DataFrame


def _strip_line_end(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def raw_fields(text: Column) -> Column:
    """Split a CSV line on commas outside double quotes, keeping fields as written.

    Lines without a quote (nearly all) use a plain split; only quoted lines
    pay for the quote-aware pattern.  A line that leaves a quote open has no fields.
    """
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), F.lit(1))
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).when(quotes % 2 == 0, fields)


def clean_field(f: Column) -> Column:
    """Trim a field, remove enclosing quotes and turn doubled quotes into one."""
    t = F.trim(f)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')
    return F.trim(F.when(quoted, inner).otherwise(t))


def split_fields(text: Column) -> Column:
    """Split a CSV line into cleaned field texts (quotes removed, trimmed)."""
    return F.transform(raw_fields(text), clean_field)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: field count of its header and the position of each wanted column."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name",
        split_fields(F.regexp_replace(_strip_line_end(F.col("line")), "^﻿", "")).alias("_hdr"),
    )
    cols = [F.col("file_name"), F.size("_hdr").alias("_width")]
    cols += [F.array_position("_hdr", name).alias(f"_at_{out}") for name, out in FEED_COLUMNS.items()]
    return head.select(*cols)


def _field_text(out: str) -> Column:
    pos = F.col(f"_at_{out}")
    value = clean_field(F.try_element_at(F.col("_fields"), F.when(pos > 0, pos.cast("int"))))
    return F.when(~value.isin(*NULL_TOKENS), value)


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line with its parsed fields and an ``_ok`` flag, headers included.

    Adds ``_text`` (the line without a final carriage return), ``_data``
    (true for non-empty data lines) and the typed output columns.  The
    verdict and typed values come out of a one-element generator, so later
    filters on them stay above it and each line is split and checked once.
    """
    body = lines.withColumn("_text", _strip_line_end(F.col("line")))
    joined = body.join(headers, "file_name", "left").withColumn("_fields", raw_fields(F.col("_text")))
    outs = list(FEED_COLUMNS.values())
    texts = joined.select(
        "file_name",
        "line_no",
        "line",
        "_text",
        "_width",
        F.size("_fields").alias("_count"),
        *[_field_text(out).alias(f"_t_{out}") for out in outs],
    )
    t = {out: F.col(f"_t_{out}") for out in outs}
    date_ok = t["reading_date"].isNull() | (
        t["reading_date"].rlike(ISO_DATE) & F.try_to_date(t["reading_date"], "yyyy-MM-dd").isNotNull()
    )
    ok = F.col("_width").isNotNull() & (F.col("_count") == F.col("_width")) & date_ok
    for m in FEED_MEASURES:
        ok = ok & (t[m].isNull() | t[m].rlike(PLAIN_DECIMAL))
    ok = F.coalesce(ok, F.lit(False))
    verdict = F.struct(
        ok.alias("_ok"),
        t["city"].alias("city"),
        F.when(ok, F.try_to_date(t["reading_date"], "yyyy-MM-dd")).alias("reading_date"),
        *[F.when(ok, t[m].cast("double")).alias(m) for m in FEED_MEASURES],
    )
    return texts.select(
        "file_name",
        "line_no",
        "line",
        "_text",
        ((F.col("line_no") > 1) & (F.col("_text") != "")).alias("_data"),
        F.inline(F.array(verdict)),
    )


def parse_feed(lines: DataFrame, once: bool = False) -> ParsedFeed:
    """Split uploaded lines into typed readings and quarantined bad lines.

    With ``once`` all lines are parsed now and kept in the shared work folder, for jobs that read them repeatedly.
    """
    return parse_lines(lines, stored_lookup(file_headers(lines)), once)


def parse_lines(lines: DataFrame, headers: DataFrame, once: bool = False) -> ParsedFeed:
    """Like :func:`parse_feed`, with the files' :func:`file_headers` given."""
    classified = classify_lines(lines.where(F.col("line_no") > 1), headers).where(F.col("_data"))
    if once:
        bad_only = lambda c: F.when(~F.col("_ok"), F.col(c)).alias(c)
        classified = stored_lookup(classified.select("_ok", "file_name", "line_no", bad_only("line"), *(c for c in PARSED_COLUMNS if c not in ("file_name", "line_no"))))
    rows = classified.where(F.col("_ok")).select(*PARSED_COLUMNS)
    bad = classified.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return ParsedFeed(rows, bad)


def csv_extract(lines: DataFrame) -> DataFrame:
    """Typed readings from the parseable data lines of every file."""
    return parse_feed(lines).rows


def feed_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with their stored text unchanged."""
    return parse_feed(lines).bad_lines


def feed_file_report(lines: DataFrame) -> DataFrame:
    """Validation summary per uploaded file: data, parsed and bad lines, repeats, date range."""
    classified = classify_lines(lines, stored_lookup(file_headers(lines)))
    data = F.col("_data")
    parsed = data & F.col("_ok")
    per_file = classified.groupBy("file_name").agg(
        F.count_if(data).cast("bigint").alias("data_lines"),
        F.count_if(parsed).cast("bigint").alias("parsed"),
        F.count_if(data & ~F.col("_ok")).cast("bigint").alias("bad"),
        F.count_if(parsed & F.col("aqi").isNull()).cast("bigint").alias("null_aqi"),
        F.count_distinct(F.when(data, F.col("_text"))).alias("_distinct"),
        F.min(F.when(parsed, F.col("reading_date"))).alias("first_date"),
        F.max(F.when(parsed, F.col("reading_date"))).alias("last_date"),
    )
    return per_file.select(
        "file_name", "data_lines", "parsed", "bad", "null_aqi",
        (F.col("data_lines") - F.col("_distinct")).cast("bigint").alias("repeated_lines"),
        "first_date",
        "last_date",
    )
