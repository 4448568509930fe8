"""Quality filtering: documents whose statistics lie far from those of their language and source are rejected.

Fixed thresholds suit no two sources alike, and plain means are dragged by the very junk they should expose.
Every language and source therefore gets a robust estimate of its own, whatever its size. The smaller it is, the
more that leans on the estimate of its language, which in turn leans on the corpus. All of it runs as built-in
functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from choicespark.llm.robust import ShrinkageConfig, chi_square_quantile, fit_mcd
from choicespark.llm.scratch import materialise
from choicespark.llm.selection import without
from choicespark.llm.text import WORD, bind, null_to_empty, words

REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each statistic, and the number n of independent trials behind it. So transformed, its sampling variance is about
# 1 / (4 n) whatever its level. Words repeat two windows at a time.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", "n_words"),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", "word_chars"),
    "capitals": ("asin(sqrt(n_with_capital / n_words))", "n_words"),
    "non_letters": ("asin(sqrt(n_with_non_letter / n_words))", "n_words"),
    "duplicate_lines": ("asin(sqrt(n_dup_lines / n_lines))", "n_lines"),
    "repeated_words": (
        "asin(sqrt(n_repeat_words / n_words))",
        f"n_words / {2 * REPEAT_WINDOW}",
    ),
}
_NOISE_COLUMNS = [f"noise_of_{name}" for name in FEATURES]
# On these grids the sums over a pool are exact, so verdicts do not depend on the order of the rows.
_FEATURE_GRID, _NOISE_GRID = 2**12, 2**32
_REST_OF_WORD = r"[^\x20\x09-\x0D]*+"


@dataclass(frozen=True)
class QualityRules:
    """What fails outright, and how far from its pool a document may lie."""

    min_words: int = 10
    max_repeated_percent: int = 20
    # The share of each language and source that is taken to be sound; in a tiny one, nearer to half.
    support: float = 0.75
    # The share of a normally distributed pool that would be rejected.
    false_alarms: float = 1e-4
    # For how many documents the centre and the covariance of the next wider pool count in a tiny one.
    borrowed_centre: float = 2
    borrowed_covariance: float = 50
    max_steps: int = 30


def compute_text_statistics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """Counts over each whole text, after the ``carried`` columns. A null text counts as empty."""
    text = null_to_empty("text")

    def counts(parts: Column) -> Column:
        found = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_with_capital": regexp_count(text, lit(r"\p{Lu}" + _REST_OF_WORD)),
            "n_with_non_letter": regexp_count(
                text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]" + _REST_OF_WORD)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in found.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parts = struct(words(text).alias("words"), lines.alias("lines"))
    return docs.select(*carried, inline(transform(array(parts), counts)))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text, lang, source); other columns are ignored.

    The result has ``doc_id``, the ``STATISTICS``, ``base_failed`` (too short or too repetitive), ``kept``,
    ``distance`` (squared Mahalanobis), whether the pool's fit ``converged``, and ``version``. The distance allows
    for the greater noise of a short text; it and ``converged`` are null if base_failed.

    Texts of any length are counted whole; null and empty ones fail the base rules. A null language or source is a
    value like any other. Ids may be null or repeated: every row counts towards its pool, and equal rows get equal
    verdicts. An empty table gives an empty result.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    passed = ~col("base_failed")
    measures = {}
    for (name, (value, trials)), noise in zip(FEATURES.items(), _NOISE_COLUMNS):
        measures[name] = when(passed, rint(expr(value) * _FEATURE_GRID) / _FEATURE_GRID)
        measures[noise] = when(
            passed, ceil(_NOISE_GRID / 4 / expr(trials)) / _NOISE_GRID
        )
    pools = {
        "corpus": _pool_key(),
        "language": _pool_key("lang"),
        "pool": _pool_key("lang", "source"),
    }
    measured = materialise(
        compute_text_statistics(
            docs,
            "doc_id",
            _version(),
            *(pool.alias(name) for name, pool in pools.items()),
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumns(measures)
    )

    borrowing = ShrinkageConfig(
        ("corpus", "language"), rules.borrowed_centre, rules.borrowed_covariance
    )
    estimates = fit_mcd(
        measured.filter(passed),
        list(FEATURES),
        rules.support,
        _NOISE_COLUMNS,
        borrowing,
        rules.max_steps,
    )
    near = col("distance") <= chi_square_quantile(1 - rules.false_alarms, len(FEATURES))
    return estimates.with_distance(measured, noises=_NOISE_COLUMNS).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        when(passed, near).otherwise(False).alias("kept"),
        "distance",
        when(passed, col("converged")).alias("converged"),
        "version",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    return without(docs, evaluate_quality(docs, rules).filter("NOT kept"), _version())


def _pool_key(*columns: str) -> Column:
    return xxhash64(to_json(array(lit("pool"), *columns)))


def _version() -> Column:
    """Tells apart rows that share an id and could be judged differently."""
    return xxhash64("text", _pool_key("lang", "source")).alias("version")


def _count_repeated_words(found: Column) -> Column:
    """How many words lie in a window that occurs twice or more, in O(n log n) steps.

    Windows are compared word for word, but only those that a hash cannot already tell from all others.
    """

    def spelt_out(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(found, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(fresh, lit(0), lambda total, more: total + more)

    repeated = _keep_duplicates_by_key(
        transform(_candidate_window_starts(found), spelt_out),
        lambda window: window.text,
    )
    return bind(sort_array(repeated.start), covered)


def _candidate_window_starts(found: Column) -> Column:
    """The starts of the windows whose first two and last two words hash like those of another window."""
    n_windows = greatest(size(found) - REPEAT_WINDOW + 1, lit(0))

    def hashed_with(values: Column, distance: int) -> Column:
        return zip_with(
            values,
            F.slice(values, distance + 1, size(values)),
            lambda a, b: xxhash64(a, b),
        )

    def suspects(hashes: Column) -> Column:
        # Half the hash and the start make one number, which sorts far faster than a struct.
        tagged = transform(hashes, lambda value, start: shiftleft(value, 32) + start)
        twins = _keep_duplicates_by_key(tagged, lambda value: shiftright(value, 32))
        starts = transform(twins, lambda value: value.bitwiseAND(2**31 - 1).cast("int"))
        return when(size(array_distinct(hashes)) < n_windows, starts).otherwise(array())

    windows = bind(
        hashed_with(found, 1), lambda pairs: hashed_with(pairs, REPEAT_WINDOW - 2)
    )
    return bind(F.slice(windows, 1, n_windows), suspects)


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose ``key`` another has too. The key must be what they sort by first."""

    def twins(ordered: Column) -> Column:
        def has_twin(value: Column, i: Column) -> Column:
            return (key(value) == key(get(ordered, i - 1))) | (
                key(value) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, has_twin)

    return bind(sort_array(values), twins)
