"""Test the nearest-school search against a brute-force comparison of all district-school pairs."""

import math
import re
from random import Random

import pytest

from choicespark.operators.nearest import nearest_schools
from tests.support import assert_rows, create_input_df

HOME_COORDINATES = [
    (0.0, 0.0),
    (1.0, 7.0),
    (1.00005, 7.00005),
    (-170.0, 89.0),
    (500.0, -3.0),
]
RNG = Random(1)
LAYOUTS = {
    "ties": [(x, y) for x in (-1.0, 0.0, 1.0) for y in (-1.0, 0.0, 1.0) if x or y] * 20,
    "one dense cluster": [
        (1 + RNG.random() / 1e4, 7 + RNG.random() / 1e4) for _ in range(5000)
    ]
    + [(1e9, 0.0)],
    "scattered": [(RNG.uniform(-180, 180), RNG.uniform(-90, 90)) for _ in range(4097)],
    "fewer than five": [(1.0, 1.0), (2.0, 2.0)],
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_search_is_exact_without_python_udfs_or_cross_joins(spark, capsys, layout):
    school_locations = list(enumerate(LAYOUTS[layout]))
    expected = []
    for district, (home_lon, home_lat) in enumerate(HOME_COORDINATES):
        lon_scale = math.cos(home_lat / 57.3)
        offsets = [
            (69.172 * (lon - home_lon) * lon_scale, 69.172 * (lat - home_lat), code)
            for code, (lon, lat) in school_locations
        ]
        nearest = sorted(
            (math.sqrt(dx**2 + dy**2), code) for dx, dy, code in offsets
        )[:5]
        expected += [
            (district, rank, "Home", code, miles)
            for rank, (miles, code) in enumerate(nearest, start=1)
        ]

    schools_df = create_input_df(
        spark,
        "schools",
        [(code, "School", code, None, *coords) for code, coords in school_locations],
    )
    result_df = nearest_schools(
        schools_df,
        create_input_df(
            spark,
            "districts",
            [(i, "Home", *coords) for i, coords in enumerate(HOME_COORDINATES)],
        ),
    )
    assert_rows(result_df, expected)
    result_df.explain()
    assert not re.search("Arrow|Python|NestedLoop|Cartesian", capsys.readouterr().out)
