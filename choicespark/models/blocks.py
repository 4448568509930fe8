"""Block storage of training data for iterative fitting.

Fitting reads the same rows several times. They are converted once to blocks of NumPy arrays and checkpointed,
so each pass is a scan without a shuffle, and an executor failure only requires rereading that executor's blocks.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from choicespark.workspace import checkpoint

PackFn = Callable[[pa.Table], Sequence[np.ndarray]]
MeasureFn = Callable[..., Sequence]
CombineFns = Sequence[Callable] | None
# Sums for only the columns of a wide matrix that a block uses: (matrix width, column indices, values).
SparseColumns = tuple[int, np.ndarray | slice, np.ndarray]

# Approximate limit on the number of partial results that a task or the driver receives.
FAN_IN = 32
# Maximum number of pre-aggregated count rows to cache on the driver between passes.
MAX_LOCAL_ROWS = 20_000

_NUMBERS_PER_BLOCK = 1_000_000
# Above this width a Hessian takes megabytes, so executors reduce to a single result before it is collected.
_WIDE_MODEL = 500
_SCHEMA = "arrays BINARY"


class DistributedBlocks:
    """Rows packed into blocks across the cluster. ``pack`` converts an Arrow table to a tuple of arrays.

    ``width`` is the number of values a pass computes per row, or per unit of the ``size`` column for
    variable-length rows. Blocks are sized so that these values fit in memory.
    """

    def __init__(self, df: DataFrame, pack: PackFn, width: int):
        self.spark = df.sparkSession
        units_per_block = math.ceil(_NUMBERS_PER_BLOCK / max(width, 1))
        self._blocks = checkpoint(
            df.mapInArrow(partial(_pack_partition, pack, units_per_block), _SCHEMA)
        )
        self._tasks = self._blocks.rdd.getNumPartitions()
        self._results_to_fetch = FAN_IN if width <= _WIDE_MODEL else 1

    def total(self, measure: MeasureFn, combine: CombineFns = None) -> tuple | None:
        """Apply ``measure`` to each block's arrays and aggregate the results. Return None if there are no blocks.

        Results are tree-reduced element-wise, using the functions in ``combine`` or addition by default.
        Each core emits one result, so the data transferred per pass does not grow with the number of blocks.
        """
        n_partitions = max(
            min(self._tasks, self.spark.sparkContext.defaultParallelism), 1
        )
        partials_df = self._blocks.coalesce(n_partitions).mapInArrow(
            partial(_aggregate_partition, measure, combine), _SCHEMA
        )
        return _tree_reduce(partials_df, n_partitions, self._results_to_fetch, combine)

    def rows(self, unpack: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
        """Build a DataFrame by applying ``unpack`` to each block's arrays."""
        return self._blocks.mapInArrow(
            lambda batches: (unpack(*block) for block in _deserialise_blocks(batches)),
            schema,
        )

    def mapped(self, change: Callable[..., Sequence]) -> DistributedBlocks:
        """Apply ``change`` to each block's arrays, without a shuffle, and return the new checkpointed blocks."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialise_blocks(batches):
                yield from _serialise_arrays(change(*block))

        transformed = copy.copy(self)
        transformed._blocks = checkpoint(
            self._blocks.mapInArrow(transform_partition, _SCHEMA)
        )
        return transformed

    def fetch(self) -> list[tuple]:
        """Collect every block's arrays to the driver. The caller must first check that they fit in memory."""
        return list(_deserialise_blocks(self._blocks.toArrow().to_batches()))


class LocalBlock:
    """Counts small enough to keep on the driver, with the same ``total`` interface as ``DistributedBlocks``."""

    def __init__(self, *arrays: np.ndarray):
        self._arrays = arrays

    def total(self, measure: MeasureFn, combine: CombineFns = None) -> tuple:
        return tuple(measure(*self._arrays))


def build_count_blocks(
    counts_df: DataFrame, pack: PackFn, width: int
) -> DistributedBlocks | LocalBlock:
    """Pack a table of counts into blocks. Small tables are collected to avoid a Spark job on every pass."""
    collected = counts_df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    return (
        LocalBlock(*pack(collected))
        if collected.num_rows <= MAX_LOCAL_ROWS
        else DistributedBlocks(counts_df, pack, width)
    )


def aggregate_table(
    df: DataFrame,
    measure: Callable[[pa.RecordBatch], Sequence],
    combine: CombineFns = None,
) -> tuple | None:
    """Aggregate like ``DistributedBlocks.total``, but over a stored table that is read only once."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialise_arrays(_merge_partials(map(measure, batches), combine))

    return _tree_reduce(
        df.mapInArrow(aggregate_batches, _SCHEMA),
        df.rdd.getNumPartitions(),
        FAN_IN,
        combine,
    )


def to_dense(sums: SparseColumns) -> np.ndarray:
    """Convert sparse columns to a dense matrix, filling the missing columns with zeros."""
    width, indices, values = sums
    if isinstance(indices, slice):
        return values
    dense = np.zeros((len(values), width))
    dense[:, indices] = values
    return dense


def add_scattered(total: SparseColumns, more: SparseColumns) -> SparseColumns:
    """Add sparse columns to a dense accumulator, so the full width is allocated per task rather than per block."""
    (width, indices, values), dense = more, to_dense(total)
    dense[:, indices] += values
    return width, slice(None), dense


def _tree_reduce(
    partials_df: DataFrame, n_partitions: int, max_results: int, combine: CombineFns
) -> tuple | None:
    while n_partitions > max_results:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        merge_partition = partial(_aggregate_partition, lambda *items: items, combine)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partition, _SCHEMA
        )
    return _merge_partials(
        (pickle.loads(row.arrays) for row in partials_df.collect()), combine
    )


def _pack_partition(
    pack: PackFn, units_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_block_row_count(table: pa.Table) -> int:
        if "size" not in table.column_names:
            return units_per_block
        return (
            int(np.searchsorted(np.cumsum(table["size"].to_numpy()), units_per_block))
            + 1
        )

    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) >= (n_rows := get_block_row_count(buffer)):
            yield from _serialise_arrays(pack(buffer[:n_rows]))
            buffer = buffer[n_rows:]
    if buffer:
        yield from _serialise_arrays(pack(buffer))


def _deserialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        pickle.loads(cell.as_buffer()) for batch in batches for cell in batch["arrays"]
    )


def _aggregate_partition(
    measure: MeasureFn, combine: CombineFns, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _serialise_arrays(
        _merge_partials(
            (measure(*block) for block in _deserialise_blocks(batches)), combine
        )
    )


def _merge_partials(results: Iterable[Sequence], combine: CombineFns) -> tuple | None:
    total = None
    for result in results:
        if total is not None:
            result = [
                merge(*pair)
                for merge, *pair in zip(combine or repeat(np.add), total, result)
            ]
        total = tuple(result)
    return total


def _serialise_arrays(arrays: Sequence | None) -> Iterator[pa.RecordBatch]:
    if arrays is not None:
        yield pa.record_batch(
            {"arrays": [pickle.dumps(tuple(arrays), pickle.HIGHEST_PROTOCOL)]}
        )
