"""Home-to-school distance using the equirectangular approximation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The published distances use these rounded constants; exact values would change every result.
MILES_PER_DEGREE = 69.172
DEGREES_PER_RADIAN = 57.3


def miles_from_home(school_struct: str | None = None) -> Column:
    """Return the miles from (``jsslong``, ``jsslat``) to (``ssslong``, ``ssslat``), or null if any is null.

    ``school_struct`` names the struct containing the school's coordinates, if they are not top-level columns.
    """
    prefix = f"{school_struct}." if school_struct else ""
    return miles_to_point(f"{prefix}ssslong", f"{prefix}ssslat")


def miles_to_point(longitude: str, latitude: str) -> Column:
    """Return the miles from (``jsslong``, ``jsslat``) to a point given as two SQL expressions."""
    east = f"{MILES_PER_DEGREE}D * ({longitude} - jsslong) * cos(jsslat / {DEGREES_PER_RADIAN}D)"
    north = f"{MILES_PER_DEGREE}D * ({latitude} - jsslat)"
    return expr(f"sqrt(pow({east}, 2) + pow({north}, 2))")
