"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from provender.toolkit.filesystem import FileSystem, join

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Used for full Parquet copies of sources, which are much larger with Spark's default codec.
COMPACT_CODEC = "zstd"

_MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="provender-"))
    return spark.sparkContext.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return join(get_checkpoint_dir(spark), "provender", f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting any previous output, and read it back."""
    FileSystem(rows.sparkSession).require_replaceable(path)
    return _write_and_read(rows, path, "overwrite")


def stage_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Stage the DataFrame as Parquet, which unlike a checkpoint supports column pruning."""
    return _write_and_read(
        rows, new_staging_path(rows.sparkSession, prefix), "errorifexists"
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _write_and_read(rows: DataFrame, path: str, mode: str) -> DataFrame:
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
