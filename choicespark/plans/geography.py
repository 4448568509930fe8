"""Jobs that analyze home-to-school distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicespark.frames import ensure_min_partitions
from choicespark.models.rank_ordered import fit_rank_ordered
from choicespark.operators import distances, nearest, sketches
from choicespark.sources.tables import load, store
from choicespark.workspace import new_folder


def application_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``application_distance``: the school, home district and distance in miles for each student and slot.

    Empty slots are kept, so each student has one row per application slot. An unmatched school or district yields
    nulls. The join to the school directory is null-safe on the school code.
    """
    distance_df = distances.application_distance(
        ensure_min_partitions(load(spark, data_dir, "students")),
        *_load_schools_and_districts(spark, data_dir),
    )
    return store(
        distance_df,
        out_dir or new_folder(spark, "application_distance"),
        "application_distance",
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each application with choice statistics, distance and admission outcome.

    Returns one row per slot that has a school and a program. ``margin`` is the score minus the choice's cutoff.
    """
    return distances.application_features(
        load(spark, data_dir, "students"), *_load_schools_and_districts(spark, data_dir)
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the admitted student count and mean distance by home district and school district.

    Returns one row per district pair, with its share of the home district's admitted students.
    """
    return distances.district_flows(
        load(spark, data_dir, "students"), *_load_schools_and_districts(spark, data_dir)
    )


def slot_profile_by_score_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean school quality and distance by score quartile and slot.

    Returns one row per quartile (1 is the lowest) and slot. The means ignore null qualities and distances.
    """
    return distances.slot_profile(
        load(spark, data_dir, "students"), *_load_schools_and_districts(spark, data_dir)
    )


def nearest_schools(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the k nearest schools to each home district.

    Returns up to k rows per district that has coordinates, ranked by ``nearness``. The result is exact.
    """
    return nearest.nearest_schools(*_load_schools_and_districts(spark, data_dir), k)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the home-to-school distance for each slot.

    Returns one row per slot: the exact count of non-null distances and their 50th, 90th and 99th percentiles.
    """
    return sketches.distance_quantiles(
        load(spark, data_dir, "students"), *_load_schools_and_districts(spark, data_dir)
    )


def rank_ordered_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-ordered logit of students' full preference lists on school quality and distance.

    Returns one row with both coefficients. Their ratio is the willingness to travel, in miles per quality point.
    """
    return fit_rank_ordered(
        load(spark, data_dir, "students"), *_load_schools_and_districts(spark, data_dir)
    )


def _load_schools_and_districts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "schools"), load(spark, data_dir, "districts")
