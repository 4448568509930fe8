"""Numeric and other small helpers shared by the statistics and the models."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, from_json, lit, when

# Reported probabilities are clamped to these bounds to avoid extreme log values.
MIN_PROBABILITY = 0.000001
MAX_PROBABILITY = 0.999999
# Utilities are clamped to this magnitude so that the difference of any two is still a finite double.
MAX_UTILITY = 8e307


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [``low``, ``high``]. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value > high, high).when(value < low, low).otherwise(value)


def clamp_probability(p: Column) -> Column:
    """Clamp a probability to the reporting bounds, without renormalising the others."""
    return clamp(p, MIN_PROBABILITY, MAX_PROBABILITY)


def clamp_utility(utility: Column) -> Column:
    """Clamp a utility so that overflow does not produce NaN probabilities."""
    return clamp(utility, -MAX_UTILITY, MAX_UTILITY)


def all_finite(*columns: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(
        " AND ".join(f"abs(`{column}`) < double('Infinity')" for column in columns)
    )


def null_if_any_null(aggregate: Column, column: str) -> Column:
    """Return the aggregate, or null if the column contains any null in the group.

    A cutoff computed from only the non-null scores could be wrong, so any missing score makes it null.
    """
    return when(expr(f"count(`{column}`) = count(*)"), aggregate)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters read its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference. With long
    expressions, the generated code then exceeds the JVM's compilation limit. A generator blocks this pushdown.
    """
    return explode(array(value))


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
