"""Home-to-school distances in miles for applications and admissions, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from choicespark.functions.geo import miles_from_home
from choicespark.functions.ranked_lists import SlotNumberingRule
from choicespark.operators.admissions import (
    CHOICE,
    choice_intake,
    school_intake,
    with_admitted_choice,
)
from choicespark.operators.applications import applications, school_admissions
from choicespark.operators.cohort import score_quantile_group
from choicespark.operators.directory import canonical_schools, home_locations
from choicespark.operators.lookup import Lookup
from choicespark.session import run_concurrently
from choicespark.workspace import checkpoint


class LocationLookup:
    """Lookup of school and home coordinates. ``school_columns`` lists extra directory columns to include."""

    def __init__(self, schools: DataFrame, districts: DataFrame, *school_columns: str):
        school_locations = canonical_schools(schools).select(
            "schoolcode", *school_columns, "ssslong", "ssslat"
        )
        self._sites, self._homes = run_concurrently(
            schools.sparkSession,
            [
                lambda: Lookup(school_locations, "schoolcode"),
                lambda: Lookup(home_locations(districts), "jssdistrict"),
            ],
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Join school and home coordinates on ``schoolcode`` and ``jssdistrict``, and add their ``distance``.

        Rows with an unmatched school or district are kept, with nulls for the missing values.
        """
        return self._homes.attach(self._sites.attach(df)).withColumn(
            "distance", miles_from_home()
        )


def application_distance(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return school and home locations and their distance in miles per student and slot, including empty slots."""
    with_distances = LocationLookup(
        schools, districts, "schoolname", "sssdistrict"
    ).locate(applications(students))
    school_columns = ("schoolname", "sssdistrict", "ssslong", "ssslat")
    home_columns = ("jssdistrict", "jsslong", "jsslat")
    return with_distances.select(
        "student_id", "slot", *CHOICE, *school_columns, *home_columns, "distance"
    )


def application_features(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return each complete application with its choice statistics, distance and admission flag."""
    location_lookup, stats_lookup = run_concurrently(
        students.sparkSession,
        [
            lambda: LocationLookup(schools, districts),
            lambda: Lookup(choice_intake(students), *CHOICE, weight="size"),
        ],
    )
    applications_df = applications(
        with_admitted_choice(students), SlotNumberingRule.COMPLETE_PAIR
    )
    # Distances compress poorly, so compute them after any shuffle.
    return location_lookup.locate(stats_lookup.attach(applications_df)).selectExpr(
        "student_id",
        "slot",
        *CHOICE,
        "slot <=> admitted_slot AS admitted",
        "coalesce(size, 0) AS size",
        "cutoff",
        "quality",
        "CAST(score AS BIGINT) - cutoff AS margin",
        "distance",
    )


def district_flows(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the admission count, share and mean distance in miles per (home district, school district)."""
    flows = checkpoint(
        LocationLookup(schools, districts, "sssdistrict")
        .locate(school_admissions(students))
        .groupBy("jssdistrict", "sssdistrict")
        .agg(count("*").alias("n_students"), avg("distance").alias("mean_distance"))
    )
    totals_lookup = Lookup(
        flows.groupBy("jssdistrict").agg(F.sum("n_students").alias("n_from_home")),
        "jssdistrict",
    )
    return totals_lookup.attach(flows).selectExpr(
        "jssdistrict",
        "sssdistrict",
        "n_students",
        "n_students / n_from_home AS share",
        "mean_distance",
    )


def slot_profile(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the mean quality and distance of listed schools by score quartile and slot."""
    location_lookup, quality_lookup, quartile = run_concurrently(
        students.sparkSession,
        [
            lambda: LocationLookup(schools, districts),
            lambda: Lookup(
                school_intake(students).select("schoolcode", "quality"), "schoolcode"
            ),
            lambda: score_quantile_group(students, 4),
        ],
    )
    applications_df = applications(
        students.filter("score IS NOT NULL").withColumn("quartile", quartile),
        SlotNumberingRule.HAS_SCHOOL,
    )
    return (
        quality_lookup.attach(location_lookup.locate(applications_df))
        .groupBy("quartile", "slot")
        .agg(
            count("*").alias("n_applications"),
            avg("quality").alias("mean_quality"),
            avg("distance").alias("mean_distance"),
        )
    )
