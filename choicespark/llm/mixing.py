"""Mix sources according to target weights, with an exact word budget per source.

Each source's documents are assigned pseudorandom hash keys and range-sorted by them. Full epochs include every
document; for the remaining budget, prefix sums in key order locate the cutoff document. A row's allocation then
depends only on its own key and its source's cutoff, so the texts never have to be sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from choicespark.llm.scratch import materialise
from choicespark.llm.text import WORD, words
from choicespark.operators.lookup import Lookup
from choicespark.operators.prefix_sums import with_exclusive_prefix_sums


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and limits for mixing sources.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. The total budget is ``scale`` times the corpus
    size. Each source is capped at ``max_epochs`` times its own size; any shortfall is redistributed to the other
    sources by weight, up to their caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def allocate_words(
    docs: DataFrame, mixture: MixtureConfig, size: str | None = None
) -> DataFrame:
    """Compute how many words each row of ``docs`` (doc_id, text, source) contributes to the mixture.

    The result has doc_id, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (including repeats)
    and source. Per source, ``taken`` sums to the rounded target. A null text has size 0, a null source is treated
    as its own source, and ids may be null. Rows with the same id, text and source get the same allocation: if the
    cutoff falls among them they split the remainder evenly, each losing less than one word to rounding. Texts are
    counted in full regardless of length. Other columns are ignored, and empty input gives an empty result.

    ``size`` may name an integer column to use instead of the word count, such as a tokenizer's ``n_tokens``.
    Targets and ``taken`` are then in that unit; a null or negative count is treated as 0.
    """
    doc_sizes = materialise(_with_size(docs, mixture, size=size))
    return _apply_cutoffs(doc_sizes, _compute_cutoffs(doc_sizes, mixture)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the mixed corpus with the columns of ``docs``, emitting each row once per epoch that samples it.

    Copies keep their id. The copy that exhausts a budget is truncated after the last word that fits, and its
    ``n_chars`` column, if present, is updated. Rows without words are dropped. Duplicate input rows each produce
    their own copies. All other edge cases are handled as in ``allocate_words``.
    """
    cutoffs = _compute_cutoffs(materialise(_with_size(docs, mixture)), mixture)
    allocations = _apply_cutoffs(
        _with_size(docs, mixture, struct("*").alias("row")), cutoffs
    )
    remaining_per_epoch = expr("if(taken > 0, sequence(taken, 1L, -size), NULL)")
    copies = allocations.select(
        "row", "size", explode(remaining_per_epoch).alias("wanted")
    )

    words_with_spacing = regexp_extract_all(
        "row.text", lit(rf"\G[\x20\x09-\x0D]*+{WORD}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_spacing, 1, col("wanted").cast("int")), ""
    )
    truncated_row = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    return copies.select(
        when(expr("wanted < size"), truncated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def compute_source_targets(
    source_sizes: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Add ``target`` to a DataFrame of ``source`` and ``source_size``, which may have any number of rows.

    Uses water-filling: every source gets the same number of words per unit of weight, up to its cap. That level
    is the maximum obtained by capping the sources in the order in which they saturate.
    """
    weighted = _with_weight(source_sizes, mixture.weights).withColumn(
        "cap", col("source_size") * float(mixture.max_epochs)
    )
    sources = materialise(weighted)
    corpus_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums = with_exclusive_prefix_sums(
        sources.filter("weight > 0").withColumn("full_at", col("cap") / col("weight")),
        ["full_at", "source"],
        capped=col("cap"),
        used=col("weight"),
    )
    budget = mixture.scale * (corpus_size or 0)
    uncapped_weight = greatest((total_weight or 0.0) - col("used"), col("weight"))
    level = (
        prefix_sums.agg(F.max((budget - col("capped")) / uncapped_weight)).first()[0]
        or 0.0
    )
    return sources.select(
        "source", "source_size", least("cap", level * col("weight")).alias("target")
    )


def _with_size(
    docs: DataFrame,
    mixture: MixtureConfig,
    *passthrough_cols: Column,
    size: str | None = None,
) -> DataFrame:
    key = xxhash64(lit(mixture.seed), "doc_id", "text").alias("key")
    count = greatest(size, lit(0)) if size else F.size(words("text"))
    return docs.select(
        "doc_id", "source", key, count.cast("long").alias("size"), *passthrough_cols
    )


def _with_weight(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mixture needs weights, none of them negative")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return source_sizes.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked = with_exclusive_prefix_sums(
        source_sizes, [asc_nulls_last("source")], place=lit(1)
    )
    return ranked.withColumn(
        "weight",
        get(lit([float(weight) for weight in values]), col("place") % len(values)),
    )


def _compute_cutoffs(doc_sizes: DataFrame, mixture: MixtureConfig) -> Lookup:
    """Compute each source's target, number of full ``epochs``, and the cutoff (``cut``) of its final partial epoch."""
    targets = Lookup(
        compute_source_targets(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), mixture
        )
        .withColumn(
            "budget",
            least(F.round("target"), floor(col("source_size") * mixture.max_epochs)),
        )
        .selectExpr(
            "source",
            "source_size",
            "target",
            "bigint(budget) div greatest(source_size, 1) AS epochs",
            "bigint(budget) % greatest(source_size, 1) AS rest",
        ),
        "source",
    )
    key_counts = doc_sizes.filter("size > 0").groupBy("source", "key", "size").count()
    prefix_sums = with_exclusive_prefix_sums(
        key_counts, ["key", "size"], within="source", before=col("size") * col("count")
    )
    cutoffs = (
        targets.attach(prefix_sums)
        .filter("before <= rest AND rest < before + size * count")
        .selectExpr(
            "source AS cut_source",
            "key AS cut_key",
            "size AS cut_size",
            "(rest - before) div count AS cut",
        )
    )
    return Lookup(
        targets.table.join(cutoffs, expr("source <=> cut_source"), "left").drop(
            "cut_source"
        ),
        "source",
    )


def _apply_cutoffs(doc_sizes: DataFrame, cutoffs: Lookup) -> DataFrame:
    last_epoch_sql = """
        CASE WHEN key < cut_key OR key = cut_key AND size < cut_size THEN size
             WHEN key = cut_key AND size = cut_size THEN cut
             ELSE 0 END"""
    return cutoffs.attach(doc_sizes).withColumn(
        "taken", expr(f"epochs * size + {last_epoch_sql}")
    )
