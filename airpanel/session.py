"""Session helpers: building a session and locating shared work storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "airpanel") -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Adaptive execution stays on so shuffle partition counts and join
    strategies follow the observed data sizes.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared, fault-tolerant folder there.  Only a local
    session without that setting gets a fresh private folder; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors and would not survive their loss.
    """
    context = _context(spark)
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "") or (context.master if context is not None else "")
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write or checkpoint"
            )
        root = tempfile.mkdtemp(prefix="airpanel-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession) -> int:
    """Cores available to jobs: the context's default parallelism, else the shuffle partition count."""
    context = _context(spark)
    if context is not None:
        return int(context.defaultParallelism)
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(rows: DataFrame, rows_each: int = 500_000) -> int:
    """How many partitions to deal ``rows`` out to, so that a task's share, and its memory, doesn't grow with the table.

    Counting a stored table reads only its files' footers.
    """
    return max(default_parallelism(rows.sparkSession), -(-rows.count() // rows_each))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, for outputs a job publishes."""
    root = checkpoint_root(spark)
    return "/".join([root, "airpanel-work", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path`, with a new unique leaf for each call."""
    return work_path(spark, *parts, uuid.uuid4().hex)
