"""Storage shared by all executors, used for checkpoints, scratch tables and default job output."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from choicespark.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths of the scratch tables written by this process; only these are ever deleted.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_scratch_tables: ContextVar[list[DataFrame]] = ContextVar(
    "scratch tables of the running step"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for checkpoints.

    Where the setting is absent, a session in one process uses its own folder under ``spark.local.dir``, which
    Spark removes when the session ends. A cluster gets an error, because its executors could not see that folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or SparkFiles.getRootDirectory())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output path for a job, so that earlier results are never overwritten."""
    return f"{shared_folder(spark)}/choicespark/{spark.sparkContext.applicationId}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialise ``rows`` as a temporary Parquet table in the shared directory.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner size statistics. It
    is deleted on ``release``, or otherwise when the application ends. ``partition_cols`` come last in the schema.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "scratch")
    rows.write.parquet(
        path, partitionBy=list(partition_cols) or None, compression="zstd"
    )
    files.remove_at_exit(spark, path)
    table = spark.read.schema(rows.schema).parquet(path)
    _scratch_folders[table] = path
    _step_scratch_tables.get([]).append(table)
    return table


def release(table: DataFrame) -> None:
    """Delete a table returned by ``scratch_table``; it must not be read afterwards. No-op for other DataFrames."""
    if path := _scratch_folders.pop(table, None):
        files.remove_scratch(table.sparkSession, path)


def frees_scratch[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialise its result as a scratch table and release its intermediate scratch tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        created_tables, result = [], None
        token = _step_scratch_tables.set(created_tables)
        try:
            rows = step(*args, **kwargs)
            result = rows if rows in created_tables else scratch_table(rows)
        finally:
            _step_scratch_tables.reset(token)
            for table in created_tables:
                if table is not result:
                    release(table)
        _step_scratch_tables.get([]).append(result)
        return result

    return wrapper


def checkpoint_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the checkpointed DataFrame with global aggregates computed over it."""
    checkpointed = checkpoint(rows)
    return (
        checkpointed,
        checkpointed.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )
