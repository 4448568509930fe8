"""Train and calibrate the licence classifier on a catalogue and a bounded sample of background paragraphs."""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from choicespark.functions.numeric import constant
from choicespark.llm.licence_notices import (
    FAMILIES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    UNKNOWN_LICENCE_NAMES,
    STATEMENT_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenceFamily,
)
from choicespark.llm.licences import (
    FAMILY_NAME_PLACEHOLDER,
    LicenceModel,
    remove_negated_clauses,
    bigrams,
    grams,
    split_paragraphs,
    tokens,
)
from choicespark.llm.scratch import materialise
from choicespark.llm.text import index_range, bind
from choicespark.workspace import release

# Corpus paragraphs matching this pattern may be notices, so they are excluded from the "unknown" examples.
_LEGAL_TERMS_PATTERN = r"(?i)licen[cs]|copyright|rights|public domain|permission|redistribut|warrant|proprietary|gpl|\bcc[ 0-]"
# Templates yield one example per licence name; sentences without a name are augmented to this many variants.
_NUM_VARIANTS = 16
_WORD_DROPOUT_PERCENT = 8
_HELD_OUT_WORDING_IN, _HELD_OUT_FAMILY_IN = 4, 8
_PENALTY, _TOLERANCE = 1e-4, 1e-4


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_background: int = 2000,
    max_iterations: int = 300,
) -> LicenceModel:
    """Train the classifier on every template-name combination and every passage in ``families``.

    The "unknown" class is trained on passing mentions, notices of uncatalogued licences, hard negatives, and up to
    ``max_background`` paragraphs sampled by hash from ``docs``, which may hold any rows or be empty. Calibration
    uses a separate model trained with some templates and families held out; those families count as unknown.
    If any fit has not converged within ``max_iterations``, a warning is issued and ``converged`` is false.
    """
    catalogue = _create_tokenized_df(
        docs.sparkSession,
        list(_generate_sentences(families)),
        "label: int, wording: int, copies: int",
    )
    vocabulary = sorted(
        row[0]
        for row in catalogue.select(explode(grams(col("tokens")))).distinct().collect()
    )
    examples = _augment_sentences(catalogue).unionByName(
        _sample_background_paragraphs(docs, max_background)
    )
    examples = examples.withColumn(
        "grams", array_distinct(bind(col("tokens"), grams))
    ).drop("tokens")
    # A single sorted partition makes training deterministic. Its size is bounded by the catalogue and the sample.
    examples = materialise(examples.repartition(1).sortWithinPartitions("draw"))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    iteration_counts = []

    def fit_regression(train_df: DataFrame, **options) -> LogisticRegressionModel:
        lr_model = LogisticRegression(
            maxIter=max_iterations, tol=_TOLERANCE, **options
        ).fit(train_df)
        iteration_counts.append(lr_model.summary.totalIterations)
        return lr_model

    def fit_classifier(train_df: DataFrame) -> LicenceModel:
        lr_model = fit_regression(
            vectorizer.transform(train_df),
            family="multinomial",
            regParam=_PENALTY,
            standardization=False,
        )
        weights = dict(
            zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
        )
        return LicenceModel(
            families, lr_model.interceptVector.toArray().round(3).tolist(), weights, {}
        )

    is_held_out_template = (
        pmod("wording", lit(_HELD_OUT_WORDING_IN)) == _HELD_OUT_WORDING_IN - 1
    )
    is_held_out_family = col("label") % _HELD_OUT_FAMILY_IN == _HELD_OUT_FAMILY_IN // 2
    holdout_model = fit_classifier(
        examples.filter(~is_held_out_template & ~is_held_out_family)
    )
    is_known = ((col("label") > 0) & ~is_held_out_family).alias("is_known")
    margin = holdout_model.predict(col("grams")).margin.alias("margin")
    margins = materialise(
        examples.filter(is_held_out_template).select(margin, is_known)
    )
    platt_model = fit_regression(_build_platt_examples(margins), weightCol="weight")
    model = fit_classifier(examples)
    for df in (catalogue, examples, margins):
        release(df)

    converged = max(iteration_counts) < max_iterations
    if not converged:
        warnings.warn(
            f"the licence model was still improving after {max(iteration_counts)} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    calibration = round(float(platt_model.coefficients[0]), 4), round(
        platt_model.intercept, 4
    )
    templates = _build_templates(docs.sparkSession, families)
    return replace(
        model, templates=templates, calibration=calibration, converged=converged
    )


def _generate_sentences(families: Mapping[str, LicenceFamily]) -> Iterator[dict]:
    """Yield labelled sentences. Those sharing a ``wording`` are held out together; passages are never held out."""
    for label, family in enumerate(
        [LicenceFamily(UNKNOWN_LICENCE_NAMES), *families.values()]
    ):
        for name in family.names:
            for example_label, templates in (
                (label, NOTICE_TEMPLATES),
                (0, MENTION_TEMPLATES),
            ):
                for index, template in enumerate(templates):
                    yield {
                        "label": example_label,
                        "wording": index,
                        "copies": 1,
                        "text": template.format(name),
                    }
        for passage in family.passages:
            yield {
                "label": label,
                "wording": 0,
                "copies": _NUM_VARIANTS,
                "text": passage,
            }
    for index, sentence in enumerate(HARD_NEGATIVES):
        yield {"label": 0, "wording": index, "copies": _NUM_VARIANTS, "text": sentence}


def _create_tokenized_df(
    spark: SparkSession, rows: list[dict], fields: str
) -> DataFrame:
    """Create a DataFrame from rows with the given ``fields`` and ``text``, replacing ``text`` with ``tokens``."""
    df = spark.range(1, numPartitions=1).select(
        inline(constant(rows, f"array<struct<{fields}, text: string>>"))
    )
    return materialise(
        df.withColumn("tokens", tokens(remove_negated_clauses("text"))).drop("text")
    )


def _augment_sentences(catalogue: DataFrame) -> DataFrame:
    """Add sentence copies with word dropout, and prepend a hard negative to about half of all examples."""
    copies = catalogue.withColumn("copy", explode(index_range(col("copies"))))
    copies = copies.withColumn("draw", xxhash64("tokens", "copy"))
    dropout_percent = when(col("copy") > 0, _WORD_DROPOUT_PERCENT).otherwise(0)
    retained_tokens = F.filter(
        "tokens", lambda _, i: pmod(xxhash64("draw", i), lit(100)) >= dropout_percent
    )
    hard_negative = lit(list(HARD_NEGATIVES))[
        pmod(F.hash("draw"), lit(len(HARD_NEGATIVES)))
    ]
    prefix_tokens = tokens(
        remove_negated_clauses(when(col("draw") % 2 == 0, hard_negative).otherwise(""))
    )
    return copies.select(
        "draw",
        "label",
        "wording",
        concat(prefix_tokens, retained_tokens).alias("tokens"),
    )


def _sample_background_paragraphs(docs: DataFrame, max_paragraphs: int) -> DataFrame:
    """Sample up to ``max_paragraphs`` paragraphs with no legal terms from roughly that many documents."""
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(max(1, docs.count()))) < max_paragraphs
    )
    paragraphs = sampled_docs.select(
        explode(split_paragraphs("text")).alias("text")
    ).filter(~col("text").rlike(_LEGAL_TERMS_PATTERN))
    sample = (
        paragraphs.withColumn("draw", xxhash64("text"))
        .orderBy("draw")
        .limit(max_paragraphs)
    )
    labelled = sample.withColumns(
        {
            "label": lit(0),
            "wording": F.hash("draw"),
            "tokens": tokens(remove_negated_clauses("text")),
        }
    )
    return labelled.drop("text")


def _build_platt_examples(margins: DataFrame) -> DataFrame:
    """Build weighted examples for fitting P(known licence) to the margin, using Platt's smoothed targets."""
    n_known, n_unknown = margins.selectExpr(
        "count_if(is_known)", "count_if(NOT is_known)"
    ).first()
    target = f"if(is_known, {(n_known + 1) / (n_known + 2)}D, {1 / (n_unknown + 2)}D)"
    weighted = margins.selectExpr(
        "margin", f"stack(2, 1, {target}, 0, 1 - {target}) AS (label, weight)"
    )
    return VectorAssembler(inputCols=["margin"], outputCol="features").transform(
        weighted
    )


def _build_templates(
    spark: SparkSession, families: Mapping[str, LicenceFamily]
) -> dict[str, list[list[str]]]:
    """Build each family's templates from the statement bigrams and the passage bigrams unique to that family."""
    rows = [
        {"family": None, "text": statement.format(FAMILY_NAME_PLACEHOLDER)}
        for statement in STATEMENT_TEMPLATES
    ]
    rows += [
        {"family": name, "text": passage}
        for name, family in families.items()
        for passage in family.passages
    ]
    tokenized_df = _create_tokenized_df(spark, rows, "family: string")
    entries = tokenized_df.select(
        "family", array_distinct(bigrams(col("tokens")))
    ).collect()
    release(tokenized_df)
    family_counts = Counter(
        gram
        for _, gram in {(family, gram) for family, ngrams in entries for gram in ngrams}
    )
    templates = [
        (family, [gram for gram in ngrams if family_counts[gram] == 1])
        for family, ngrams in entries
    ]
    return {
        name: [
            ngrams for family, ngrams in templates if ngrams and family in (name, None)
        ]
        for name in families
    }
