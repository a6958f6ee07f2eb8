"""Session helpers: building a session for local runs and finding the
shared folder used for checkpoints and snapshot writes."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of this application are removed once unreferenced,
    # so iterative jobs and long-running streams do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.sql.ui.retainedExecutions": "50",
}


def build_session(master: str = "local[*]", app: str = "memberflow",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Returns None when the session has no such folder; callers then skip
    optional writes instead of falling back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at ``spark.checkpoint.dir`` if the conf is set
    but the context does not know it yet."""
    root = checkpoint_root(spark)
    if root and not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


_local = threading.local()


def _track(df: DataFrame) -> DataFrame:
    tracked = getattr(_local, "tracked", None)
    if tracked is not None:
        tracked.append(df)
    return df


@contextmanager
def released_on_exit() -> Iterator[None]:
    """Unpersist, on leaving the block, everything ``materialize`` and
    ``cut_lineage`` persisted inside it (in this thread). A stream wraps
    each micro-batch in it, so a long-running stream does not pile up the
    cached intermediate results of past batches."""
    outer = getattr(_local, "tracked", None)
    _local.tracked = []
    try:
        yield
    finally:
        for df in _local.tracked:
            df.unpersist()
        _local.tracked = outer


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably so that iterative plans stay short.

    Checkpoints into the shared checkpoint folder, which also keeps the
    result through the loss of an executor; without such a folder the
    result is persisted and stays recomputable from its lineage.
    """
    if ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return _track(df.persist(StorageLevel.MEMORY_AND_DISK))


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, or the warehouse where the session names none."""
    return checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")


def output_root(spark: SparkSession) -> str:
    """Folder for snapshots written by the jobs, below the shared folder."""
    return os.path.join(shared_root(spark), "memberflow-snapshots")


def materialize(df: DataFrame) -> DataFrame:
    """Keep a result that several later steps of one job read.

    Persisted in memory and on local disk; a lost partition is recomputed
    from the lineage, which stays short because loops use ``cut_lineage``.
    """
    return _track(df.persist(StorageLevel.MEMORY_AND_DISK))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows
    (checked by reading at most ``max_rows + 1``), else unchanged, so the
    join falls back to a shuffle."""
    from pyspark.sql import functions as F
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
