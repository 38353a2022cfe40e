"""Runtime utilities for multi-step jobs: shared workspaces, checkpointing, parallel execution and logging."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

log = logging.getLogger("tillhouse")

_TINY_BYTES = 256 * 2**10
# Spark's default input split size per task.
_SPLIT_BYTES = 128 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return f"{get_shared_folder(spark)}/tillhouse/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory for reuse. Partitioning and row order are stable afterwards."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so downstream joins have accurate size statistics."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, based on file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame, partition_key: str | Column) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row processing.

    A Parquet row group is read by a single task regardless of its size. The input is returned unchanged if it is
    streaming, has enough files or bytes to use all cores, or is too small to justify a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _TINY_BYTES < estimate_size_bytes(df) < num_cores * _SPLIT_BYTES
    ):
        return df
    return (
        df.repartition(num_cores, partition_key)
        if len(df._jdf.inputFiles()) < num_cores
        else df
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that a small step doesn't leave the cluster idle.

    Returns the results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def logged(job: str) -> Iterator[None]:
    """Log a job's start, duration and outcome. Exceptions are re-raised."""
    log.info("%s started", job)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception("%s failed after %.1f s", job, time.monotonic() - start_time)
        raise
    log.info("%s succeeded in %.1f s", job, time.monotonic() - start_time)
