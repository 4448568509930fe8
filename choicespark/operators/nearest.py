"""An exact k-nearest-neighbour join from districts to schools, implemented with joins and aggregations.

Schools are sorted along a Z-order curve and packed into a hierarchy of bounding boxes, so boxes are smaller where
schools are dense. The hierarchy is searched top-down for each district. At each level, the boxes alone give a
search radius guaranteed to contain k schools, and boxes entirely outside that radius are pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, when

from choicespark.functions.geo import miles_from_home, miles_to_point
from choicespark.functions.numeric import all_finite
from choicespark.operators.directory import canonical_schools
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import number_rows
from choicespark.workspace import checkpoint

# Maximum number of schools or child boxes per bounding box.
_FAN_OUT = 64
_BITS_PER_AXIS = 31
# Pads the search radius to allow for floating-point rounding error.
_RADIUS_MARGIN = 1 + 1e-9


def nearest_schools(schools: DataFrame, districts: DataFrame, k: int = 5) -> DataFrame:
    """Return the k nearest canonical schools for each district with coordinates, breaking ties by lowest code."""
    indexed_schools = _index_school_locations(schools, k)
    n_schools = indexed_schools.count()
    box_sizes = [_FAN_OUT]
    while box_sizes[-1] < n_schools:
        box_sizes.append(box_sizes[-1] * _FAN_OUT)

    origins = districts.selectExpr(
        "district_id",
        "jssdistrict",
        "point_x AS jsslong",
        "point_y AS jsslat",
        "0L AS box",
    )
    candidates = checkpoint(origins.filter(all_finite("jsslong", "jsslat")))
    for box_size in reversed(box_sizes[:-1]):
        candidates = _expand_candidate_boxes(
            candidates, _build_bounding_boxes(indexed_schools, box_size), k
        )

    distance_window = Window.partitionBy("district_id").orderBy(
        "distance", "schoolcode"
    )
    return (
        Lookup(candidates, "box")
        .attach(
            indexed_schools.withColumn("box", expr(f"(place - 1) div {_FAN_OUT}")),
            "inner",
        )
        .withColumn("distance", miles_from_home())
        .withColumn("nearness", F.row_number().over(distance_window))
        .filter(col("nearness") <= k)
        .select("district_id", "nearness", "jssdistrict", "schoolcode", "distance")
    )


def _index_school_locations(schools: DataFrame, k: int) -> DataFrame:
    """Add a Z-order position (``place``) to geocoded schools. Keep at most k per location, as no more can qualify."""
    geocoded = canonical_schools(schools.filter("schoolcode IS NOT NULL")).filter(
        all_finite("ssslong", "ssslat")
    )
    row_number = F.row_number().over(
        Window.partitionBy("ssslong", "ssslat").orderBy("schoolcode")
    )
    locations = geocoded.select(
        "schoolcode", "ssslong", "ssslat", row_number.alias("at_spot")
    ).filter(col("at_spot") <= k)
    return number_rows(
        locations.withColumn("curve", _z_order()),
        ["curve", "ssslong", "ssslat", "schoolcode"],
        "place",
    )


def _z_order() -> Column:
    """Compute the Z-order value by interleaving coordinate bits. Out-of-range coordinates are clamped."""
    x, y = (
        f"bigint(least(1, greatest(0, {name} / 360 + 0.5)) * {2**_BITS_PER_AXIS - 1})"
        for name in ("ssslong", "ssslat")
    )
    bit_positions = f"sequence({_BITS_PER_AXIS - 1}, 0)"
    return expr(
        f"aggregate({bit_positions}, 0L, (curve, bit) -> 4 * curve + 2 * getbit({x}, bit) + getbit({y}, bit))"
    )


def _build_bounding_boxes(indexed_schools: DataFrame, box_size: int) -> DataFrame:
    """Build a bounding box per ``box_size`` consecutive schools, with its ID (``inner``) and parent ID (``box``)."""
    return (
        indexed_schools.groupBy(expr(f"(place - 1) div {box_size}").alias("inner"))
        .agg(
            count("*").alias("schools"),
            F.min("ssslong").alias("west"),
            F.max("ssslong").alias("east"),
            F.min("ssslat").alias("south"),
            F.max("ssslat").alias("north"),
        )
        .withColumn("box", expr(f"`inner` div {_FAN_OUT}"))
    )


def _expand_candidate_boxes(
    candidates: DataFrame, child_boxes: DataFrame, k: int
) -> DataFrame:
    """Replace each district's candidate boxes with the child boxes that could contain one of its k nearest schools."""
    min_distance = miles_to_point(
        "least(east, greatest(west, jsslong))", "least(north, greatest(south, jsslat))"
    )
    max_distance = greatest(
        *(miles_to_point(x, y) for x in ("west", "east") for y in ("south", "north"))
    )
    district_window = Window.partitionBy("district_id")
    return (
        Lookup(candidates, "box")
        .attach(child_boxes, "inner")
        .withColumn("farthest", max_distance)
        .withColumn(
            "enough", F.sum("schools").over(district_window.orderBy("farthest")) >= k
        )
        .withColumn(
            "radius", F.min(when(col("enough"), col("farthest"))).over(district_window)
        )
        .filter(
            col("radius").isNull() | (min_distance <= col("radius") * _RADIUS_MARGIN)
        )
        .withColumn("box", col("inner"))
        .select(*candidates.columns)
    )
