"""Text column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

# A word is a maximal run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words without normalising them. Returns an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def version() -> Column:
    """Return a 64-bit hash of ``text``, used to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("version")


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array 0, step, 2 * step, ... up to ``stop`` (exclusive); empty unless ``stop`` is positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline an ordinary column's expression into a lambda that uses it, where it would be
    re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
