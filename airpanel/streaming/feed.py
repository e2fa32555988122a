"""Streaming ingestion of uploaded CSV files.

Arriving lines are parsed with the batch parser; parsed rows and quarantined
lines are written into the batch's own folders (replaced if the batch is
replayed after a restart).  A log of landed line numbers keeps every line from
landing twice, however often its upload is sent.  An upload may arrive in parts:
the log keeps headers for later parts, and lines that came before their header
wait in it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpanel.sources.feed import PARSED_COLUMNS, file_headers, parse_lines
from airpanel.sources.tables import FEED_LINES_SCHEMA
from airpanel.streaming.sinks import BATCH_COLUMN, batch_folder, read_batches, write_batch


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed-line files dropped into ``folder`` as a stream."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _lines_log(landing: str) -> str:
    return f"{landing.rstrip('/')}/_lines"


def start_feed_ingest(
    stream: DataFrame, landing: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving upload files into ``landing`` and quarantine bad lines."""

    def _ingest(batch: DataFrame, batch_id: int) -> None:
        log = read_batches(batch.sparkSession, _lines_log(landing), FEED_LINES_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)
        fresh = batch.dropDuplicates(["file_name", "line_no"]).join(log, ["file_name", "line_no"], "left_anti")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            is_header = F.col("line_no") == 1
            headers = file_headers(log.where(is_header).select(*fresh.columns).unionByName(fresh.where(is_header)))
            # Only waiting lines have their text in the log; they land with their header.
            waiting = log.where(~is_header & F.col("line").isNotNull()).select(*fresh.columns)
            ready = waiting.join(fresh.where(is_header), "file_name", "left_semi").unionByName(fresh.join(headers, "file_name", "left_semi"))
            parsed = parse_lines(ready, headers)
            write_batch(parsed.rows, landing, batch_id)
            write_batch(parsed.bad_lines, quarantine, batch_id)
            with_header = headers.select("file_name", F.lit(True).alias("_known"))
            seen = fresh.join(with_header, "file_name", "left")
            keep = F.when(is_header | F.col("_known").isNull(), F.col("line"))
            write_batch(seen.select("file_name", "line_no", keep.alias("line")), _lines_log(landing), batch_id)
        finally:
            fresh.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landed parsed rows over all batches."""
    return spark.read.parquet(f"{landing.rstrip('/')}/{BATCH_COLUMN}=*").select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined lines over all batches."""
    return spark.read.parquet(quarantine).select("file_name", "line_no", "line")


__all__ = ["batch_folder", "feed_stream", "read_landing", "read_quarantine", "start_feed_ingest"]
