"""Small helpers shared by the text operators: cutting lineage and walking texts in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.session import fresh_work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


_recordings: list[list[str]] = []


def own(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a re-read and not the whole chain, and Spark plans joins from
    the real size.
    """
    path = fresh_work_path(df.sparkSession, "llm")
    df.write.parquet(path)
    for made in _recordings:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredTables:
    """The tables that :func:`store` writes in the ``with`` blocks of this object; it can delete these and nothing else."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, []

    def __enter__(self) -> StoredTables:
        _recordings.append(self._made)
        return self

    def __exit__(self, *error) -> None:
        _recordings.pop()

    def keep_last(self) -> None:
        """Delete all but the table written last, once nothing reads the others any more."""
        while len(self._made) > 1:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(0))
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def blocks(sizes: Iterable[int], most_bytes: int) -> Iterator[slice]:
    """Consecutive texts of at most ``most_bytes`` together; a single longer text is a block of its own."""
    first, size, end = 0, 0, 0
    for i, own in enumerate(sizes):
        if i > first and size + own > most_bytes:
            yield slice(first, i)
            first, size = i, 0
        size, end = size + own, i + 1
    if first < end:
        yield slice(first, end)


def _text_slices(column: pa.Array, most_bytes: int) -> Iterator[slice]:
    return blocks(pa.compute.binary_length(column).fill_null(0).to_pylist(), most_bytes)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as bytes; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_blocks(batches: Iterator[pa.RecordBatch], most_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with the texts of their column ``text``, in blocks that bound what a task holds at once."""
    for batch in batches:
        for part in _text_slices(batch.column("text"), most_bytes):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, utf8(rows.column("text"))


def text_function(values: Callable[[list[bytes]], np.ndarray], most_bytes: int = 1 << 20) -> Callable[[Column], Column]:
    """A column function from ``values``, which gives a double for each of a list of texts."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        parts = (utf8(texts[part]) for part in _text_slices(texts, most_bytes))
        return pa.array(np.concatenate([np.zeros(0), *map(values, parts)]))

    return run
