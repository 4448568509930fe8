"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenise.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the ``documents`` columns plus any extra input columns. Every stage reads texts of any length without truncation,
and returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from choicespark.llm.decontamination import drop_contaminated
from choicespark.llm.jobs import END_OF_DOCUMENT, TOKENIZER, TRAINING_MIX
from choicespark.llm.mixing import mix_sources
from choicespark.llm.near_dedup import drop_near_duplicates
from choicespark.llm.quality import drop_low_quality
from choicespark.llm.scratch import materialise
from choicespark.llm.tables import load
from choicespark.llm.token_store import write_tokens
from choicespark.workspace import frees_scratch, new_folder, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null id, language or source is treated as a regular value. Duplicate
    rows are kept or dropped together, long texts are evaluated in full, and extra columns are preserved.
    """
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by similarity >= 0.8 on five-word shingles.

    Rows with a null id or no words match nothing and are kept. Rows with the same id and text are deduplicated.
    Long texts are compared in full, and extra columns are preserved.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Each row is checked on its text alone, regardless of id, so duplicate rows are
    kept or dropped together. Long texts are searched in full, and extra columns are preserved.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its word budget; a document selected in two epochs appears twice.

    Null and empty texts have no words and are dropped. A null source is treated as a separate source, and every
    duplicate row counts towards the budget. Only the text at a budget boundary is truncated, regardless of its
    length. Extra columns are preserved.
    """
    return mix_sources(docs, TRAINING_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to the shared directory and return each document's location and checksum.

    A null or empty text is encoded as just the end-of-document token, and long texts are encoded in full. Every row
    is written, including those with a null or duplicate id. Extra columns are ignored.
    """
    return write_tokens(
        docs, new_folder(spark, "tokens"), TOKENIZER, END_OF_DOCUMENT
    ).checksums()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet.

    Each output is released once the next one is written, so at most two copies of the corpus exist at a time.
    """
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = _materialise_stage(stage, spark, docs, sf_dir)
        release(previous)
    return docs


@frees_scratch
def _materialise_stage(
    stage: Callable[..., DataFrame], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialise(stage(spark, docs, sf_dir))
