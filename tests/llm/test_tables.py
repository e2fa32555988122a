"""Tables written between steps, and their removal."""

import os

from airpanel.llm.tables import StoredTables, store


def test_only_tables_written_inside_are_removed(spark):
    before, stored = store(spark.range(3)), StoredTables(spark)
    folder = lambda df: os.path.dirname(df.inputFiles()[0].removeprefix("file:"))
    with stored:
        first, second = store(spark.range(4)), store(spark.range(5))
    after = store(spark.range(6))
    gone = folder(first)
    stored.keep_last()
    assert not os.path.exists(gone)
    assert [df.count() for df in (before, second, after)] == [3, 5, 6]
    with stored:
        third = store(spark.range(7))
    gone = folder(second)
    stored.keep_last()
    assert not os.path.exists(gone) and third.count() == 7
