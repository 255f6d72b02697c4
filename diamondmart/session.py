"""Spark session and shared storage locations.

Jobs that write take their scratch space from ``spark.checkpoint.dir``, the
shared folder a cluster names for reliable checkpoints.  Only a local session
with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "diamondmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.sources.partitionOverwriteMode", "static"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then also registered as its checkpoint directory.  A cluster session
    without it is refused, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="diamondmart-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/diamondmart/{label}-{uuid.uuid4().hex[:12]}"


def bound_methods(spark: SparkSession) -> None:
    """Let Spark run plans over wide rows step by step where one generated method would be too long for the JVM to compile.

    Such a method is interpreted, which takes several times as long.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def in_parallel(steps: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs and return their results by name.

    Each step writes its own table; submitting them together lets the
    scheduler overlap small jobs instead of leaving executors idle between them.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}
