"""Join a large table to a lookup table that may itself grow with the data.

School statistics, the directory and per-score aggregates are usually small, but this is not guaranteed, and
one school or score can account for a third of the large table. ``Lookup`` therefore estimates the lookup
table's size once and broadcasts it only if it is small. Otherwise it uses a shuffle join and salts the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    first,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from choicespark.workspace import checkpoint, checkpoint_and_measure

BROADCAST_BYTES_SETTING = "spark.choicespark.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
ROWS_PER_SALT_SETTING = "spark.choicespark.lookup.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 1_000_000

# Hot keys are detected from a sample with about this many rows for each salt value a key needs.
_SAMPLED_ROWS_PER_SALT = 100
# Any key beyond this limit accounts for at most 1 / _MAX_SALTED_KEYS of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 20_000
# Only this many top distinct weights can be broadcast. The rest use the shuffle join, even if they would fit.
_MAX_WEIGHTS = 100_000
_HASH_ENTRY_BYTES = 48


class Lookup:
    """A lookup table that picks its join strategy by estimated size. Joins on ``keys`` are null-safe.

    ``weight`` names a count column that is constant per key and tends to be high for hot keys. If the table is too
    large to broadcast in full, its highest-weight rows are still broadcast, and only unmatched rows are shuffled.
    """

    def __init__(self, table: DataFrame, *keys: str, weight: str | None = None):
        conf = table.sparkSession.conf
        self._keys = keys
        self.table, metrics = checkpoint_and_measure(
            table, size=F.sum(_row_bytes(table))
        )
        self._rows_per_salt = int(
            conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
        )
        max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        self.is_empty = metrics["size"] is None
        self.is_broadcast = (metrics["size"] or 0) <= max_bytes
        # The highest-weight rows are broadcast twice: once to find matches and once for the anti join.
        self._heaviest = (
            _heaviest(self.table, weight, max_bytes // 2)
            if weight and not self.is_broadcast
            else None
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is left, inner, left_semi or left_anti."""
        if self.is_broadcast:
            return _null_safe_join(df, broadcast(self.table), self._keys, how)
        if self._heaviest is None:
            return self._attach_salted(df, how)
        hot_rows = broadcast(self._heaviest)
        salted_result = self._attach_salted(
            _null_safe_join(df, hot_rows, self._keys, "left_anti"), how
        )
        if how == "left_anti":
            return salted_result
        return _null_safe_join(
            df, hot_rows, self._keys, "inner" if how == "left" else how
        ).unionByName(salted_result)

    def attach_each(
        self, df: DataFrame, row_id: str, probes: dict[str, Sequence[str]]
    ) -> DataFrame:
        """Look up several keys per row, such as the school in each slot.

        ``probes`` maps each output column to its join key columns in ``df``. Each output column holds the
        matching lookup row as a struct, or null. Keys must be unique in the lookup table, and
        ``row_id`` must be unique in ``df``.
        """
        row_struct = struct(*self.table.columns)
        if self.is_broadcast:
            for name, columns in probes.items():
                join_condition = " AND ".join(
                    f"{column} <=> {name}.{key}"
                    for column, key in zip(columns, self._keys)
                )
                df = df.join(
                    broadcast(self.table.select(row_struct.alias(name))),
                    expr(join_condition),
                    "left",
                )
            return df
        stack_args = ", ".join(
            f"'{name}', {', '.join(columns)}" for name, columns in probes.items()
        )
        unpivoted = df.selectExpr(
            row_id,
            f"stack({len(probes)}, {stack_args}) AS (_probe, {', '.join(self._keys)})",
        )
        aggs = (
            first(when(col("_probe") == name, row_struct), ignorenulls=True).alias(name)
            for name in probes
        )
        return df.join(
            self.attach(unpivoted, "inner").groupBy(row_id).agg(*aggs), row_id, "left"
        )

    def _attach_salted(self, df: DataFrame, how: str) -> DataFrame:
        """Run a salted join, spreading each hot key across tasks and replicating its lookup rows for each salt.

        Sampling affects only partitioning, never the join result. The salt is derived from the input
        partition ID so that task retries are deterministic.
        """
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / self._rows_per_salt)
        hot_keys = checkpoint(
            df.select(*self._keys)
            .sample(fraction, seed=0)
            .groupBy(*self._keys)
            .agg(ceil(count("*") / (fraction * self._rows_per_salt)).alias("_salts"))
            .filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )

        def add_salt(join_side: DataFrame, salt_sql: str) -> DataFrame:
            with_salt_counts = _null_safe_join(
                join_side, broadcast(hot_keys), self._keys, "left"
            )
            return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop("_salts")

        salted = add_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))")
        replicated = add_salt(
            self.table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return _null_safe_join(
            salted, replicated.hint("merge"), (*self._keys, "_salt"), how
        ).drop("_salt")


def _heaviest(table: DataFrame, weight: str, budget_bytes: int) -> DataFrame | None:
    """Return the rows for as many of the highest weights as fit in ``budget_bytes``, or None if there are none."""
    bytes_per_weight = (
        table.filter(col(weight).isNotNull())
        .groupBy(weight)
        .agg(F.sum(_row_bytes(table)))
    )
    min_weight = None
    for value, size in (
        bytes_per_weight.orderBy(desc(weight)).limit(_MAX_WEIGHTS).collect()
    ):
        if (budget_bytes := budget_bytes - size) < 0:
            break
        min_weight = value
    return None if min_weight is None else table.filter(col(weight) >= min_weight)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def _row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in bytes in a broadcast hash table."""
    field_sizes = (
        _value_bytes(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return expr(" + ".join([f"{_HASH_ENTRY_BYTES}L", *field_sizes]))


def _value_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes("element", data_type.elementType)
        return f"8 + coalesce(aggregate({value}, 16L, (size, element) -> size + {element_size}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(
        f"cannot measure {value}, which is of type {data_type.simpleString()}"
    )
