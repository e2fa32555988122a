"""Join helpers: lookups that Spark sizes itself, and a keyed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.session import fresh_work_path


def stored_lookup(lookup: DataFrame) -> DataFrame:
    """Write a per-key lookup once to a fresh shared folder and read it back.

    Joins then know its true size: Spark broadcasts it below its own broadcast
    threshold and shuffles beyond it.  Every call computes the lookup anew, so
    rows that arrived since the last call always count, and nothing stays cached.
    """
    path = fresh_work_path(lookup.sparkSession, "lookups")
    lookup.write.parquet(path)
    return lookup.sparkSession.read.schema(lookup.schema).parquet(path)


def merge(left: DataFrame, right: DataFrame, on, how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Keyed merge of two tables on the columns ``on``, keeping one copy of each key column.

    With ``null_safe`` a null key matches a null key, as in a dataframe
    library's merge; otherwise nulls never match, as in SQL.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return left.join(right, keys, how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    key_cols = [F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) if how in ("full", "full_outer", "outer", "right", "right_outer")
                else left[k].alias(k) for k in keys]
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [renamed[c] for c in renamed.columns if not c.startswith("_r_")]
    return joined.select(*key_cols, *rest_left, *rest_right)
