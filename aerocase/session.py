"""Session helpers: a local session for tests and a shared work folder.

Jobs that cut lineage or stage tables write under the folder the cluster names
in ``spark.checkpoint.dir``. Only when neither that setting nor the context's own
checkpoint folder is set (a local run or a test) is a fresh private folder made.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
MIN_READ_TASKS = "spark.sql.files.minPartitionNum"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "aerocase") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, created privately only when none is set."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    if not root and context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        # The setting itself is fixed once a session runs; the context remembers the folder.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aerocase-"))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root or context.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def finer_reads(spark: SparkSession, tasks_per_core: int = 32) -> Iterator[None]:
    """Within this block, tables are read by many small tasks.

    For jobs that take a few deliveries out of a table: their rows often lie
    together, so of one task for each core only a few would have any.
    """
    before = spark.conf.get(MIN_READ_TASKS, None)
    spark.conf.set(MIN_READ_TASKS, str(tasks_per_core * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(MIN_READ_TASKS)
        else:
            spark.conf.set(MIN_READ_TASKS, before)
