"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a table, built and probed with built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
)

# The top bits of a key select one 64-bit block, so the filter has at most 2 ** 21 rows regardless of key count.
_BLOCK_BITS = 21
_BITS_PER_KEY = 4


def bloom_filter_rows(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose ``key`` (a 64-bit hash) may be in ``build_df``.

    There are no false negatives. The false positive rate is about 1% with ten million keys.
    """
    block = shiftrightunsigned(key, 64 - _BLOCK_BITS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {6 * k}) & 63))"
            for k in range(_BITS_PER_KEY)
        )
    )
    blocks = build_df.groupBy(block.alias("_block")).agg(bit_or(bitmask).alias("_bits"))
    might_contain = (block == col("_block")) & (
        bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    # A semi join would be pushed below the projection that computes the key, which would then be computed five times.
    return probe_df.join(broadcast(blocks), might_contain).drop(*blocks.columns)
