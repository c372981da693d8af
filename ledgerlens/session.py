"""Spark session settings used by the jobs.

On a cluster the session comes from the platform and this module only reads
from it.  ``get_session`` is for local runs and tests: it sets the options the
plans rely on (ANSI mode, UTC, adaptive execution) and nothing that would fight
a cluster's own configuration when a session already exists.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Options every plan in this package expects.  Adaptive execution coalesces
# small shuffle partitions, turns joins whose side turns out small at run time
# into broadcast joins (a size check made on real data, with sort-merge as the
# other way), and splits skewed join partitions.
PLAN_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # PySpark otherwise records the Python call site of every DataFrame and
    # Column call in the JVM (several extra gateway round trips per call);
    # the jobs build plans of thousands of expressions, so this is off.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution merges shuffle partitions below this size.  Sheet
    # cleaning parses every cell with regular expressions after a shuffle of
    # few bytes; with the 1 MB default a small run collapses into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "ledgerlens") -> SparkSession:
    """Return the active session, or build a local one for development."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in PLAN_OPTIONS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream checkpoints.

    A cluster names it in ``spark.checkpoint.dir``; that value is always used
    when present.  A session without it gets a fresh private folder if all of
    it runs in one process; on a cluster that folder would be another one on
    every machine, so there it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where one job reads an intermediate in many branches: the branches
    then read the written copy instead of each recomputing (and
    re-shuffling) its lineage, and a lost executor costs a re-read, not a
    recomputation.  (Measured against writing a Parquet table to the same
    folder, the checkpoint was faster here: no file-commit protocol.)
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the checkpoint folder for one run's intermediate tables."""
    base = checkpoint_dir(spark)
    path = os.path.join(base, name)
    return path
