"""Reading city-day CSV files directly from storage.

Two layouts are common:

* a few large CSV files with one header each (an export of a whole
  period): read with Spark's CSV reader, every column as text, then matched
  to the wanted columns by header name and validated;
* many small upload files, each with its own header whose column order may
  differ: each file is read whole, split into numbered lines and parsed
  exactly as uploaded lines are (see :mod:`airpanel.sources.feed`).

Both return typed readings plus the rows or lines that failed validation,
and apply the same rules: missing-value tokens become null, dates must be
real ``yyyy-MM-dd`` dates and measures plain decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators.quality import duplicate_count, null_count
from airpanel.sources.feed import (
    FEED_COLUMNS,
    FEED_MEASURES,
    ISO_DATE,
    NULL_TOKENS,
    PLAIN_DECIMAL,
    ParsedFeed,
    parse_feed,
)


def read_city_day_csv(spark: SparkSession, path: str) -> ParsedFeed:
    """Read headered CSV files whose columns are found by name; returns typed rows and bad rows.

    Bad rows keep their text fields so they can be inspected.  Other
    columns of the files are kept as text after the wanted ones.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    names = {c.strip().lstrip("﻿"): c for c in raw.columns}
    missing = [h for h in FEED_COLUMNS if h not in names]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    extras = [c for c in raw.columns if c.strip().lstrip("﻿") not in FEED_COLUMNS]

    def text(header: str) -> F.Column:
        value = F.trim(F.col(f"`{names[header]}`"))
        return F.when(~value.isin(*NULL_TOKENS), value)

    t = {out: text(header) for header, out in FEED_COLUMNS.items()}
    date_ok = t["reading_date"].isNull() | (
        t["reading_date"].rlike(ISO_DATE) & F.try_to_date(t["reading_date"], "yyyy-MM-dd").isNotNull()
    )
    ok = date_ok
    for m in FEED_MEASURES:
        ok = ok & (t[m].isNull() | t[m].rlike(PLAIN_DECIMAL))
    staged = raw.select(
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        *[t[out].alias(f"_t_{out}") for out in FEED_COLUMNS.values()],
        *[F.col(f"`{c}`") for c in extras],
    )
    rows = staged.where("_ok").select(
        F.col("_t_city").alias("city"),
        F.try_to_date("_t_reading_date", "yyyy-MM-dd").alias("reading_date"),
        *[F.col(f"_t_{m}").cast("double").alias(m) for m in FEED_MEASURES],
        *[F.col(f"`{c}`") for c in extras],
    )
    bad = staged.where(~F.col("_ok")).drop("_ok")
    return ParsedFeed(rows, bad)


def upload_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``, subfolders included: its path and whole text."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"), "value")


def numbered_lines(files: DataFrame) -> DataFrame:
    """The lines of :func:`upload_files`, in the shape of uploaded lines."""
    # A final newline leaves one empty trailing line, which parsing skips.
    return files.select("file_name", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_upload_files(spark: SparkSession, path: str) -> ParsedFeed:
    """Read many small CSV upload files, each parsed by its own header.

    Each file becomes one row of text, split into numbered lines, so the
    result has the shape of uploaded lines and is parsed the same way.
    Suited to files of one city and month; large files belong to
    :func:`read_city_day_csv`.
    """
    return parse_feed(numbered_lines(upload_files(spark, path)))


def extract(spark: SparkSession, path: str) -> tuple[DataFrame, int, int]:
    """Read a city-day CSV export and count missing AQI and duplicate city-dates before cleaning.

    Unparseable rows raise an error, as a strict extract step should.
    """
    parsed = read_city_day_csv(spark, path)
    bad = parsed.bad_lines.limit(1).collect()
    if bad:
        raise ValueError(f"unparseable CSV row, for example {bad[0].asDict()}")
    rows = parsed.rows
    nulls = null_count(rows).first()["null_aqi"]
    dups = duplicate_count(rows).first()["duplicate_rows"]
    return rows, int(nulls), int(dups)
