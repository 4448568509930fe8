"""Filter full documents using decisions computed on a narrow projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from choicespark.operators.lookup import Lookup


def without(docs: DataFrame, excluded: DataFrame, version: Column) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id`` and ``version``, preserving all document columns.

    Document text is shuffled only if the excluded keys are measured as too large to broadcast.
    """
    excluded_keys = Lookup(
        excluded.select("doc_id", "version").distinct(), "doc_id", "version"
    )
    keyed_docs = docs.select(
        "doc_id", version.alias("version"), struct("*").alias("row")
    )
    return excluded_keys.attach(keyed_docs, "left_anti").select("row.*")
