"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression on sparse word unigrams and bigrams predicts a licence family or "unknown", and
Platt scaling calibrates the probability of "unknown". A prediction is confirmed only if the paragraph also matches
a family-specific template: one of the family's names within a statement, or one of its passages. The model is
small and fixed in size, so a scan is a single pass of built-in functions with no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    coalesce,
    concat,
    crc32,
    exp,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from choicespark.functions.numeric import constant
from choicespark.llm.licence_notices import STOP_WORDS, LicenceFamily
from choicespark.llm.text import index_range, bind, null_to_empty

UNKNOWN = "unknown"
# Placeholder token for any name of the predicted family in templates.
FAMILY_NAME_PLACEHOLDER = "nameofthefamily"

# A paragraph ends at a blank line, or at a line break after the end of a sentence; wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*+|[ \t\r]*+\n\s*+)"
# Matches negations such as "not licensed under ..." through to the end of the clause.
_NEGATION_PATTERN = (
    r"n(?:(?<!\p{L}n)(?:ot|ever|either|or|o longer)|['’]t)\s+(?:[\p{L}\p{N}.]++[\s-]+){0,3}?"
    r"(?:under|covered|governed|subject|licensed|public domain)\b(?:(?!\bbut\b)[^.;,:])*+"
)
_VERSION_PREFIX_PATTERN = r"v(?=[0-9])"
# Digits are excluded because all families use the same version numbers.
_TOKEN = r"cc0|\p{L}+"
# A hyphen makes a name part of a longer one, as in CC BY-SA, unless one of these words follows.
_END_OF_NAME = r"(?!\p{L}|-(?!clause|licens|only|or|style)\p{L})"


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier. Class 0 is "unknown", followed by the ``families`` in order.

    ``calibration`` holds the Platt scaling slope and intercept. Each template is a list of bigrams.
    """

    families: Mapping[str, LicenceFamily]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    calibration: tuple[float, float] = (1.0, 0.0)
    converged: bool = True

    def scores(self, ngrams: Column) -> Column:
        """Compute the linear score of each class. Weights are stored in hash buckets for constant-time lookup."""
        buckets = [{} for _ in self.weights]
        for gram, weights in self.weights.items():
            buckets[zlib.crc32(gram.encode()) % len(buckets)][gram] = weights

        def sum_weights(weight_table: Column) -> Column:
            def get_weights(gram: Column) -> Column:
                return try_element_at(
                    weight_table[
                        (crc32(gram.cast("binary")) % len(buckets)).cast("int")
                    ],
                    gram,
                )

            known_ngrams = array_distinct(
                F.filter(ngrams, lambda gram: get_weights(gram).isNotNull())
            )
            intercepts = constant(list(self.intercepts), "array<double>")
            return aggregate(
                known_ngrams,
                intercepts,
                lambda acc, gram: zip_with(acc, get_weights(gram), lambda a, b: a + b),
            )

        return bind(constant(buckets, "array<map<string, array<double>>>"), sum_weights)

    def predict(self, ngrams: Column) -> Column:
        """Return a struct of the top ``family``, its ``probability``, ``p_unknown`` and the uncalibrated ``margin``."""
        slope, intercept = self.calibration

        def predict_from_scores(scores: Column) -> Column:
            family_scores = F.slice(scores, 2, len(self.families))

            def apply_softmax(max_score: Column) -> Column:
                def build_prediction(sum_exp: Column) -> Column:
                    margin = max_score + log(sum_exp) - scores[0]
                    p_unknown = 1 / (1 + exp(slope * margin + intercept))
                    return struct(
                        lit([UNKNOWN, *self.families])[
                            array_position(family_scores, max_score).cast("int")
                        ].alias("family"),
                        ((1 - p_unknown) / sum_exp).alias("probability"),
                        p_unknown.alias("p_unknown"),
                        margin.alias("margin"),
                    )

                return aggregate(
                    family_scores,
                    lit(0.0),
                    lambda acc, score: acc + exp(score - max_score),
                    build_prediction,
                )

            return bind(array_max(family_scores), apply_softmax)

        return bind(self.scores(ngrams), predict_from_scores)

    def template_match(self, family: Column, paragraph: Column) -> Column:
        """Return the highest fraction of template bigrams found in the paragraph, across the family's templates."""
        templates = constant(dict(self.templates), "map<string, array<array<string>>>")[
            family
        ]
        patterns = {
            name: _name_pattern(entry.names) for name, entry in self.families.items()
        }
        masked = regexp_replace(
            remove_negated_clauses(paragraph),
            constant(patterns, "map<string, string>")[family],
            FAMILY_NAME_PLACEHOLDER,
        )

        def compute_max_overlap(paragraph_bigrams: Column) -> Column:
            overlaps = transform(
                templates,
                lambda template: size(array_intersect(paragraph_bigrams, template))
                / size(template),
            )
            return coalesce(array_max(overlaps), lit(0.0))

        return bind(bind(tokens(masked), bigrams), compute_max_overlap)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    max_unknown: float = 0.5,
    min_template_match: float = 0.6,
) -> DataFrame:
    """Classify every paragraph of every row of ``docs`` (doc_id, text).

    Returns doc_id, the primary ``family`` or "unknown", all confirmed ``families``, ``n_paragraphs``, and
    ``findings``: one entry per predicted notice, with its paragraph index, family, probability, template match
    score and ``confirmed`` flag. The primary family has the highest total score. The k-th confirmed paragraph
    contributes probability / k, because a text states its own licence before citing others. Ties go to the family
    that appears first, and families that grant rights take precedence over those that only reserve them.

    Texts are never truncated; null and empty texts are "unknown". Rows are processed independently, regardless of
    id. Other columns are ignored, and empty input yields an empty result.
    """
    granting_families = [
        name for name, family in model.families.items() if family.grants_rights
    ]

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def confirm_prediction(prediction: Column) -> Column:
            def build_finding(match_score: Column) -> Column:
                return struct(
                    index.alias("paragraph"),
                    prediction.family.alias("family"),
                    prediction.probability.alias("probability"),
                    match_score.alias("template_match"),
                    (match_score >= min_template_match).alias("confirmed"),
                )

            match_score = model.template_match(prediction.family, paragraph)
            return when(
                prediction.p_unknown <= max_unknown, bind(match_score, build_finding)
            )

        return bind(
            model.predict(bind(tokens(remove_negated_clauses(paragraph)), grams)),
            confirm_prediction,
        )

    def select_primary_family(confirmed: Column) -> Column:
        def build_rank_key(family: Column, index: Column) -> Column:
            weighted_scores = transform(
                confirmed,
                lambda finding, k: when(
                    finding.family == family, finding.probability / (k + 1)
                ),
            )
            total_score = aggregate(
                array_compact(weighted_scores), lit(0.0), lambda acc, score: acc + score
            )
            return struct(
                family.isin(granting_families),
                total_score,
                -index,
                family.alias("family"),
            )

        return coalesce(
            array_max(
                transform(array_distinct(confirmed.family), build_rank_key)
            ).family,
            lit(UNKNOWN),
        )

    def build_summary(paragraph_results: Column) -> Column:
        confirmed = F.filter(paragraph_results, lambda finding: finding.confirmed)
        return struct(
            bind(confirmed, select_primary_family).alias("family"),
            array_sort(array_distinct(confirmed.family)).alias("families"),
            size(paragraph_results).cast("long").alias("n_paragraphs"),
            array_compact(paragraph_results).alias("findings"),
        )

    return docs.select(
        "doc_id",
        inline(
            transform(
                array(transform(split_paragraphs("text"), classify_paragraph)),
                build_summary,
            )
        ),
    )


def split_paragraphs(text: Column | str) -> Column:
    """Split text into non-blank paragraphs."""
    return F.filter(
        split(null_to_empty(text), _PARAGRAPH_BREAK),
        lambda paragraph: paragraph.rlike(r"\S"),
    )


def remove_negated_clauses(paragraph: Column | str) -> Column:
    """Lowercase a paragraph, normalise "licence" to "license", and strip negated clauses and version prefixes."""
    normalised = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_replace(
        normalised, f"{_NEGATION_PATTERN}|{_VERSION_PREFIX_PATTERN}", " "
    )


def tokens(lowercase_text: Column) -> Column:
    """Tokenize lowercase text and remove stop words."""
    return F.filter(
        regexp_extract_all(lowercase_text, lit(_TOKEN), 0),
        lambda token: ~token.isin(STOP_WORDS),
    )


def bigrams(words: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    return transform(
        index_range(size(words) - 1), lambda i: concat(words[i], lit(" "), words[i + 1])
    )


def grams(words: Column) -> Column:
    """Return the unigrams and bigrams used as classifier features."""
    return concat(words, bigrams(words))


def _name_pattern(names: Sequence[str]) -> str:
    """Build a regex matching any complete name with arbitrary word separators. It never matches if ``names`` is empty."""
    patterns = (
        r"\P{L}++".join(re.findall(r"cc0|[^\W\d_]+", name.lower())) for name in names
    )
    return rf"(?<!\p{{L}})(?:{'|'.join(sorted(patterns, key=len, reverse=True)) or '(?!)'}){_END_OF_NAME}"
