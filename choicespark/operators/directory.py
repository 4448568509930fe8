"""Deduplicate the school directory and the district list to prevent join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from choicespark.functions.numeric import null_if_any_null
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key


def canonical_schools(schools: DataFrame) -> DataFrame:
    """Deduplicate schools by code (including null), preferring the longest name, then the earliest row.

    A code with any null name is dropped, because its longest name is unknown.
    """
    order_by = [length("schoolname").desc_nulls_first(), "school_row_id"]
    return first_per_key(schools, ["schoolcode"], order_by).filter(
        "schoolname IS NOT NULL"
    )


def get_longest_name_rows(schools: DataFrame) -> DataFrame:
    """Return all rows tied for their code's longest name. File order determines which of these is canonical."""
    with_lengths = schools.withColumn("name_length", length("schoolname"))
    max_lengths = with_lengths.groupBy("schoolcode").agg(
        null_if_any_null(F.max("name_length"), "schoolname").alias("name_length")
    )
    max_length_lookup = Lookup(
        max_lengths.filter("name_length IS NOT NULL"), "schoolcode", "name_length"
    )
    return max_length_lookup.attach(with_lengths, "left_semi").drop("name_length")


def home_locations(districts: DataFrame) -> DataFrame:
    """Return ``jsslong`` and ``jsslat`` for each district name, keeping the earliest row among duplicates."""
    deduplicated = first_per_key(districts, ["jssdistrict"], ["district_id"])
    return deduplicated.selectExpr(
        "jssdistrict", "point_x AS jsslong", "point_y AS jsslat"
    )


def directory_conflicts(schools: DataFrame) -> DataFrame:
    """Return school codes that have conflicting districts or locations, or are dropped because of a null name."""
    return (
        schools.filter("schoolcode IS NOT NULL")
        .groupBy("schoolcode")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT nullif(schoolname, '')) AS n_names"),
            expr("count(DISTINCT nullif(sssdistrict, '')) AS n_districts"),
            expr("count(DISTINCT ssslong, ssslat) AS n_locations"),
            expr("bool_or(schoolname IS NULL) AS has_null_name"),
        )
        .filter("n_districts > 1 OR n_locations > 1 OR has_null_name")
    )
