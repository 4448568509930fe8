"""Column expressions for parsing the fields of a CSV record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    trim,
    when,
)
from pyspark.sql.types import DataType

# The null marker. An empty field is also null in a numeric column, but is '' in a string column.
MISSING = "NA"

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed.

    Each field must either contain no quotes or be fully quoted with embedded quotes doubled.
    """
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), fields)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_fields`` and unescape embedded quotes."""
    content = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), content).otherwise(field)


def as_number(content: Column, data_type: DataType | str) -> Column:
    """Cast a field's content to a non-string type, returning null if it is blank, missing or unparseable."""
    return when(~trim(content).isin("", MISSING), content.try_cast(data_type))
