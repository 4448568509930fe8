"""Corpus jobs. Each runs one operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2

from choicespark.llm.decontamination import flag_contamination
from choicespark.llm.fingerprints import (
    ScaledSketch,
    estimate_containment,
    fingerprint_documents,
    merge_fingerprints,
    fingerprint_to_hex,
)
from choicespark.llm.licence_training import train_licence_model
from choicespark.llm.licences import scan_licences
from choicespark.llm.line_dedup import remove_repeated_line_runs
from choicespark.llm.minhash import SimilarityConfig
from choicespark.llm.mixing import MixtureConfig, allocate_words
from choicespark.llm.near_dedup import near_duplicates
from choicespark.llm.quality import evaluate_quality
from choicespark.llm.spelling import VariantRules, group_variants, extract_words
from choicespark.llm.substring_dedup import remove_repeated_passages
from choicespark.llm.tables import load
from choicespark.llm.text import words
from choicespark.llm.token_counts import count_tokens
from choicespark.llm.token_store import write_tokens
from choicespark.llm.warc import read_warc, write_warc
from choicespark.llm.whitening import whiten
from choicespark.workspace import new_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TRAINING_MIX = MixtureConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check whether they are typical for its language and source."""
    return evaluate_quality(load(spark, data_dir, "documents")).drop("version")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document and the paragraphs that declare them."""
    docs = load(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_model(docs))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new directory, read them back and return each record's metadata."""
    warc_dir = out_dir or new_folder(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 13) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"), window)
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str, min_lines: int = 1) -> DataFrame:
    """Remove lines, or runs of lines, that occur earlier in the corpus."""
    return remove_repeated_line_runs(load(spark, data_dir, "documents"), min_lines)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    return allocate_words(load(spark, data_dir, "documents"), TRAINING_MIX)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER, limit: int = 2048
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a context length of ``limit`` tokens."""
    counts = count_tokens(load(spark, data_dir, "documents"), tokenizer)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_pre_tokens", "n_whole"
    )


def near_dedup(spark: SparkSession, data_dir: str, shingle_words: int = 4) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write token shards to a new directory, read them back and return each document's location and checksum."""
    shard_dir = out_dir or new_folder(spark, "tokens")
    return write_tokens(
        load(spark, data_dir, "documents"), shard_dir, tokenizer, END_OF_DOCUMENT
    ).checksums()


def embedding_whitening(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Project each embedding onto the leading principal components, centred and scaled to unit variance."""
    return whiten(load(spark, data_dir, "embeddings"), components=components).select(
        "vec_id", "whitened"
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 7
) -> DataFrame:
    """List the words in the corpus, mapping likely misspellings to a much more frequent spelling."""
    return group_variants(
        extract_words(load(spark, data_dir, "documents"), min_length),
        VariantRules(min_length),
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, scale: int = 8
) -> DataFrame:
    """Compute a hex-encoded fingerprint per document, for comparing documents of any length."""
    fingerprinted = fingerprint_documents(
        load(spark, data_dir, "documents"), ScaledSketch(scale=scale)
    )
    return fingerprinted.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint")
    )


def corpus_overlap(
    spark: SparkSession, data_dir: str, other_dir: str | None = None
) -> DataFrame:
    """Estimate the fraction of each document contained in the corpus in ``other_dir`` (default: the benchmark)."""
    reference_docs = (
        load(spark, other_dir, "documents")
        if other_dir
        else load(spark, data_dir, "benchmark")
    )
    return estimate_containment(
        load(spark, data_dir, "documents"), merge_fingerprints(reference_docs)
    )
