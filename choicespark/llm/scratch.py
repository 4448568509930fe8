"""Intermediate tables written to shared storage so they survive executor loss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from choicespark.workspace import scratch_table

FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_setting: dict[SparkSession, str] = {}


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and immediately clean up its shuffle files.

    A multi-step job then only needs enough disk space for its largest step, rather than for all steps combined.
    """
    with freeing_shuffles(df.sparkSession):
        return scratch_table(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion. Query results are unaffected.

    The setting is session-wide, so concurrent writes are reference-counted: the first sets it and the last restores it.
    """
    with _lock:
        if not _active_writes[spark]:
            _original_setting[spark] = spark.conf.get(FREE_SHUFFLES_SETTING)
            spark.conf.set(FREE_SHUFFLES_SETTING, "true")
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(FREE_SHUFFLES_SETTING, _original_setting.pop(spark))
