"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (a broadcast only when the measured side is small), splits skewed
# partitions of hot keys, and coalesces small shuffle partitions.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


MB = 1024 * 1024


def scale_settings(input_bytes: int, cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``cores`` executor cores.

    Scans split files at ``target_partition_mb``. Shuffles start with one
    partition per ``target_partition_mb`` of input, clamped to two to four per
    core: the jobs filter and project before they shuffle, so shuffled data is
    a fraction of the input, and the number of shuffle blocks (map tasks times
    partitions) must stay manageable. Adaptive execution then merges small
    partitions to the advisory size and splits skewed ones. Broadcasts stay
    capped at 64 MB of measured size.
    """
    by_size = -(-input_bytes // (target_partition_mb * MB))
    partitions = min(max(2 * cores, by_size), 4 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * target_partition_mb}m",
    }


def build_session(app_name: str = "carlead", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the job settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, checkpoints and models.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, made once per application and
    then set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="carlead-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
        _LOCAL_WORK_DIRS[app_id] = folder
    return _LOCAL_WORK_DIRS[app_id]


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, under the shared working folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few functions that start Spark jobs at the same time; returns their results in order.

    Jobs that leave most cores idle, such as the growing of trees, then share the cluster.
    """
    work_dir(spark)
    tasks = list(tasks)
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
        return [each.result() for each in started]


def table_name(job: str) -> str:
    """A catalogue name for one run's table, so reruns never see old rows."""
    return f"{job}_{uuid.uuid4().hex[:12]}"
