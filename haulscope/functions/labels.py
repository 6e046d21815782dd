"""Convert addresses to the city labels used as grouping keys in rankings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, octet_length, when

from haulscope.functions.text import format_template, format_tenths

# Address levels in order of preference, and fallback labels for missing names.
NAME_LEVELS = ("city", "town", "village", "county")
LOOKUP_ERROR = "Lookup Error"
NOT_FOUND = "Location not found"
UNNAMED = "Unknown Location"
REGION_LABEL = "Region ({}, {})"


def preferred_name(get_name: Callable[[str], Column]) -> Column:
    """Return the first non-null, non-empty name; ``get_name`` maps an address level to its name."""
    return coalesce(
        *(when(get_name(level) != "", get_name(level)) for level in NAME_LEVELS)
    )


def preferred_level(get_name: Callable[[str], Column]) -> Column:
    """Return the address level selected by :func:`preferred_name`."""
    return coalesce(*(when(get_name(level) != "", level) for level in NAME_LEVELS))


def display_name(name: Column) -> Column:
    """Replace a non-ASCII name with an empty string, since reports are ASCII-only."""
    return when(octet_length(name) != length(name), "").otherwise(name)


def city_label(lookup_ok: Column, found: Column, name: Column) -> Column:
    """Return the label for a row with ``latitude`` and ``longitude``, given its lookup result.

    ``name`` comes from :func:`display_name`. If it is empty, fall back to the row's coordinates.
    """
    region = format_template(
        REGION_LABEL, format_tenths(col("latitude")), format_tenths(col("longitude"))
    )
    label = when(name.isNull(), UNNAMED).when(name == "", region).otherwise(name)
    return when(lookup_ok, when(found, label).otherwise(NOT_FOUND)).otherwise(
        LOOKUP_ERROR
    )
