"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from choicespark.frames import create_local_dataframe

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "kept n_words size version row key count pool target taken family start spans doc n_tokens tokens".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "lonely"),
    (904, "no break em\x1cfile\x85next line \0nul 😀 é İ ẞ ΟΔΟΣ"),
    (-(2**63), "the smallest id there is, with a few words of its own"),
    (2**63 - 1, "the largest id there is, with some other words"),
    (None, "a row that has no id but has words all the same"),
    (None, None),
    (905, "one row that was delivered twice, word for word"),
    (905, "one row that was delivered twice, word for word"),
    (906, "two rows that share an id"),
    (906, "and differ in what they say"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    parts = []
    for index in range(n_words):
        word = "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        parts.append(word.capitalize() if index % 11 == 0 else word)
        parts.append(".\n" if index % 33 == 32 else ". " if index % 11 == 10 else " ")
    return "".join(parts).rstrip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text[, lang, source]) rows, adding columns with colliding names."""
    full_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    df = create_local_dataframe(
        spark, full_rows, "doc_id long, text string, lang string, source string"
    ).repartition(n_partitions)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    extra, missing = (
        [row[:200] for row in rows][:5]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert actual_counts == expected_counts, f"unexpected: {extra}; missing: {missing}"


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
