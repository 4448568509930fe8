"""Conditional logit of first choice among all individual schools, on quality and distance.

Students from the same home district share a menu, so the likelihood needs only one menu per district, its chooser
count and the mean features of the chosen schools. Each pass is O(districts * schools) regardless of the number of
students, and no menu is collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, pmod, struct

from choicespark.functions.geo import miles_from_home
from choicespark.functions.numeric import all_finite
from choicespark.models.menus import Menus, fit_slopes
from choicespark.models.newton import Solution
from choicespark.models.separation import MAX_FEATURE_DIFFERENCE
from choicespark.models.spread_menus import DistributedMenus
from choicespark.operators.admissions import school_intake
from choicespark.operators.applications import first_choices
from choicespark.operators.directory import canonical_schools, home_locations
from choicespark.operators.lookup import Lookup
from choicespark.workspace import checkpoint

_FEATURES = ("quality", "distance")
# Number of hash buckets the schools are split into for the cross join with districts.
_BLOCKS = 64


def school_demand(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Each rated and located school's ``observed`` and ``expected`` first choices, with both fitted slopes."""
    geocoded_schools = canonical_schools(schools).filter(
        all_finite("ssslong", "ssslat")
    )
    rated_schools = geocoded_schools.join(
        school_intake(students).filter("quality IS NOT NULL"), "schoolcode"
    )
    school_lookup = Lookup(
        rated_schools.select("schoolcode", "quality", "ssslong", "ssslat"), "schoolcode"
    )
    home_lookup = Lookup(
        home_locations(districts).filter(all_finite("jsslong", "jsslat")), "jssdistrict"
    )
    distance = least(miles_from_home(), lit(MAX_FEATURE_DIFFERENCE))

    choice_counts = (
        first_choices(students)
        .groupBy("jssdistrict", "schoolcode")
        .agg(count("*").alias("n"))
    )
    choices = checkpoint(
        school_lookup.attach(
            home_lookup.attach(choice_counts, "inner"), "inner"
        ).withColumn("distance", distance)
    )
    chosen_means = struct(
        *(expr(f"sum(n * {name}) / sum(n) AS {name}") for name in _FEATURES)
    ).alias("picked")
    per_district = choices.groupBy(
        col("jssdistrict").alias("chooser_id"), "jsslong", "jsslat"
    )
    per_district = per_district.agg(F.sum("n").alias("n"), chosen_means)
    replicated_districts = Lookup(
        per_district.withColumn("block", expr(f"explode(sequence(0, {_BLOCKS - 1}))")),
        "block",
    )
    offers = replicated_districts.attach(
        school_lookup.table.withColumn(
            "block", pmod(F.hash("schoolcode"), lit(_BLOCKS))
        ),
        "inner",
    )
    offers = offers.select(
        "chooser_id", "n", "picked", "schoolcode", "quality", distance.alias("distance")
    )
    menus = DistributedMenus.relative_to_picked(offers, _FEATURES)

    solution = (
        Solution()
        if choices.isEmpty()
        else fit_slopes(Menus(students.sparkSession, _FEATURES, [menus]))
    )
    demand_dfs = [
        school_lookup.table.selectExpr(
            "schoolcode", "quality", "0L AS n", "double(NULL) AS expected"
        )
    ]
    demand_dfs.append(choices.selectExpr("schoolcode", "quality", "n", "NULL"))
    slopes = [None] * len(_FEATURES)
    if solution.converged:
        slopes = solution.point.tolist()
        demand_dfs.append(
            menus.probabilities(solution.point).selectExpr(
                "schoolcode", "NULL", "0", "n * p"
            )
        )
    grouped = reduce(DataFrame.union, demand_dfs).groupBy("schoolcode")
    return grouped.agg(
        F.max("quality").alias("quality"),
        F.sum("n").alias("observed"),
        F.sum("expected").alias("expected"),
        *(
            lit(slope).cast("double").alias(f"g_{name}")
            for name, slope in zip(_FEATURES, slopes)
        ),
    )
