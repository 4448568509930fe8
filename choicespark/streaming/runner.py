"""Helpers to read a table as a stream, write micro-batches exactly once, and process all available input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, spark_partition_id, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from choicespark.sources import schemas
from choicespark.sources.versioned import VersionedTable

FILES_PER_BATCH_SETTING = "spark.choicespark.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1_000

# Late data is always accepted, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHARES = 64
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """The streaming writers that maintain a table, together with a function that reads it."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    @contextmanager
    def running(self, **trigger) -> Iterator[list[StreamingQuery]]:
        """Start the streaming queries with a trigger such as ``processingTime``, and stop them on exit."""
        with ExitStack() as cleanup:
            queries = []
            with _state_settings(self.spark):
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
                    cleanup.callback(queries[-1].stop)
            yield queries

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, then stop and return the table."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return self.read()


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream ``<data_dir>/<table_name>.parquet``, either a directory that receives new files or a single file."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(schemas.BY_TABLE[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a literal path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use with ``build_update_writer``.

    The state store holds a SHA-256 digest of each row seen. A first deduplication pass is salted by input partition,
    so that a heavily duplicated row does not skew a single task.
    """
    salted = df.withColumns(
        {
            "_digest": unhex(sha2(to_json(struct("*")), 256)),
            "_share": spark_partition_id() % _SHARES,
        }
    )
    return (
        salted.dropDuplicates(["_digest", "_share"])
        .dropDuplicates(["_digest"])
        .select(*df.columns)
    )


def build_append_writer(
    df: DataFrame, out_dir: str, table_name: str
) -> DataStreamWriter:
    """Build a writer that appends to ``<out_dir>/<table_name>``. Readers see only committed micro-batches."""
    return df.writeStream.format("parquet").options(
        path=f"{out_dir}/{table_name}",
        checkpointLocation=f"{out_dir}/progress/{table_name}",
    )


def build_update_writer(
    df: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch(batch, version)`` to advance a table from version 0 to 1, 2 and so on.

    Spark may replay its last micro-batch after a restart. If that version is already committed, the batch goes to
    the noop sink, because upstream stateful operators need it to be fully consumed to rebuild their state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version == table.next_version:
            apply_batch(batch, version)
        elif version == table.next_version - 1:
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the progress in {checkpoint_dir} does not belong to the stored table"
            )

    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a streaming query copies them at startup."""
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK, ExitStack() as cleanup:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                cleanup.callback(spark.conf.unset, name)
        yield
