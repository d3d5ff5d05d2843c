"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

SMALL_TASK_BYTES = 16 << 20
# Approximate number of feed rows that fit in SMALL_TASK_BYTES of memory.
SMALL_TASK_ROWS = 1 << 17
# Approximate ratio of a feed's shuffle size to its Parquet size.
_SHUFFLE_GROWTH_FACTOR = 4
# File split size that holds about as many rows as a small task reads from a shuffle.
SMALL_SPLIT_BYTES = SMALL_TASK_BYTES // _SHUFFLE_GROWTH_FACTOR

Item = TypeVar("Item")
Result = TypeVar("Result")


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for streaming state and file listings, which adaptive execution cannot size."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if runs_on_one_machine(spark)
        else partitions
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A temporary folder stands in only when the setting is absent and Spark runs on one machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not runs_on_one_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tallyweek-")
        )
    return context.getCheckpointDir()


def get_job_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Where a job writes: the caller's folder, or else a new one inside the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, for results that several branches read."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_table(rows: DataFrame) -> DataFrame:
    """Write one step of a loop to a table in the shared folder and read it back.

    A checkpoint inherits its plan's size estimate, and a join's estimate is a product. Over many steps
    that number gets so long that planning stalls. A written table starts again from its real size.
    """
    path = get_job_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query keeps a copy of the settings it was started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_task_settings() -> dict[str, str]:
    """Return settings that target about :data:`SMALL_TASK_BYTES` of file or shuffle input per task."""
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    return dict.fromkeys(config_keys, str(SMALL_TASK_BYTES))


def small_task_count(scan: DataFrame) -> int:
    """Estimate how many small tasks the files in ``scan`` need, for a plan that runs under the caller's settings."""
    size_bytes = int(
        str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return max(
        get_task_count(scan.sparkSession), math.ceil(size_bytes / SMALL_SPLIT_BYTES)
    )


@contextmanager
def small_tasks(
    *scans: DataFrame, split_bytes: int = SMALL_TASK_BYTES
) -> Iterator[None]:
    """Limit task size for the enclosed actions, scaling the number of tasks with the size of ``scans``.

    Hashing or sorting mostly distinct rows holds a task's entire input in memory, where a feed row is about
    twenty times its size in Parquet. A default-sized split would need gigabytes.
    """
    spark = scans[0].sparkSession
    with session_settings(
        spark,
        small_task_settings() | {"spark.sql.files.maxPartitionBytes": str(split_bytes)},
    ):
        num_splits = max(scan.select(lit(1)).rdd.getNumPartitions() for scan in scans)
        min_partitions = math.ceil(num_splits * split_bytes / SMALL_SPLIT_BYTES)
        partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            yield
