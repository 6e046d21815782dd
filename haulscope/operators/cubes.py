"""Earth-centred cube grids that turn proximity searches into equi-joins.

A point with prefix ``p`` is stored in the columns ``p_x``, ``p_y`` and ``p_z``, in km. A row's cube
is identified by its ``edge`` length in km and the indices ``cube_x``, ``cube_y`` and ``cube_z``.
Edge lengths are powers of two, so each cube nests exactly inside its parent on a coarser grid.
Unlike latitude/longitude cells, cubes have a uniform size and no discontinuity at the poles or the
antimeridian.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from haulscope.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    is_valid_position,
    to_point,
)

AXES = ("x", "y", "z")
CUBE_COLUMNS = ["edge", *(f"cube_{axis}" for axis in AXES)]

# Tolerance for rounding errors when pruning candidates. It can only retain extra candidates.
MARGIN_KM = 1e-6

# Distances are compared in ticks (whole micrometres) so that rounding errors do not break ties.
TICKS_PER_KM = 1e9

# Each cube subdivides into SUBDIVISION_FACTOR ** 3 cubes of the next finer grid.
SUBDIVISION_FACTOR = 4

# Eight of the largest cubes enclose the Earth. An address packs a point's three indices on the
# finest grid, counted from the minimum corner of those eight cubes, into one integer.
LARGEST_EDGE_KM = 2.0**13
SMALLEST_EDGE_KM = 2.0**-5
_BITS_PER_AXIS = 19
_ADDRESS_BITS = _BITS_PER_AXIS * len(AXES)


def point_columns(prefix: str) -> list[str]:
    """Return the names of a point's three coordinate columns."""
    return [f"{prefix}_{axis}" for axis in AXES]


def with_point(
    df: DataFrame, prefix: str, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Add a position's Cartesian coordinates, which are null if the position is invalid."""
    valid_latitude = when(is_valid_position(latitude, longitude), col(latitude))
    coordinates = to_point(valid_latitude, longitude)
    return df.withColumns(dict(zip(point_columns(prefix), coordinates, strict=True)))


def ticks_between(prefix: str, other_prefix: str) -> Column:
    """Return the Euclidean distance between two points, in ticks (whole micrometres)."""
    sq_distance = _sum_of_squares_sql(
        f"{prefix}_{axis} - {other_prefix}_{axis}" for axis in AXES
    )
    return expr(f"rint(sqrt({sq_distance}) * {TICKS_PER_KM}D)")


def ticks_to_km(ticks: Column) -> Column:
    """Convert a :func:`ticks_between` result to a great-circle distance in km."""
    return chord_to_arc_km(ticks / TICKS_PER_KM)


def edge_covering(length_km: float) -> float:
    """Round ``length_km`` up to a power-of-two edge length between 1 km and ``LARGEST_EDGE_KM``."""
    return min(2.0 ** math.ceil(math.log2(max(length_km, 1.0))), LARGEST_EDGE_KM)


def with_cube(df: DataFrame, prefix: str, edge: float) -> DataFrame:
    """Set each row's cube columns to the cube that contains its point."""
    indices = {
        f"cube_{axis}": expr(f"floor({prefix}_{axis} / {edge}D)") for axis in AXES
    }
    return df.withColumns({"edge": lit(edge), **indices})


def cube_key() -> Column:
    """Pack the row's cube into one integer: grid level, then the address of its minimum corner."""
    level = f"bigint(rint(log2(edge / {SMALLEST_EDGE_KM}D)))"
    corner = _address_sql(f"cube_{axis} * edge" for axis in AXES)
    return expr(f"{corner} | shiftleft({level}, {_ADDRESS_BITS})")


def address_of(prefix: str) -> Column:
    """Return a point's packed address, which :func:`cube_key_at` maps to its cube on any grid."""
    return expr(_address_sql(point_columns(prefix)))


def cube_key_at(address: str, edge: float) -> Column:
    """Return the :func:`cube_key` of the cube with the given edge length that contains an address.

    Two bit operations per grid keep a search's generated code small enough for Java to compile.
    """
    level = round(math.log2(edge / SMALLEST_EDGE_KM))
    axis_mask = 2**_BITS_PER_AXIS - 2**level
    mask = sum(axis_mask << shift for shift in range(0, _ADDRESS_BITS, _BITS_PER_AXIS))
    return expr(f"({address} & {mask}L) | {level << _ADDRESS_BITS}L")


def distance_to_cube_km(prefix: str) -> Column:
    """Return the minimum distance in km from a point to the row's cube."""
    centre_offsets = (
        f"abs({prefix}_{axis} - (cube_{axis} + 0.5D) * edge)" for axis in AXES
    )
    axis_distances = (
        f"greatest({offset} - edge * 0.5D, 0D)" for offset in centre_offsets
    )
    return expr(f"sqrt({_sum_of_squares_sql(axis_distances)})")


def cubes_within(df: DataFrame, prefix: str, reach_km: float, edge: float) -> DataFrame:
    """Explode each row into the cubes on the Earth's surface within ``reach_km`` of its point."""
    max_index = math.floor(EARTH_RADIUS_KM / edge)
    radius = reach_km + MARGIN_KM
    df = df.withColumn("edge", lit(edge))
    for axis in AXES:
        low = f"greatest(floor(({prefix}_{axis} - {radius}D) / {edge}D), {-max_index - 1})"
        high = f"least(floor(({prefix}_{axis} + {radius}D) / {edge}D), {max_index})"
        df = df.withColumn(f"cube_{axis}", expr(f"explode(sequence({low}, {high}))"))
    return df.filter(_touches_surface() & (distance_to_cube_km(prefix) <= radius))


def _address_sql(coords: Iterable[str]) -> str:
    indices = (
        f"floor(({km} + {LARGEST_EDGE_KM}D) * {1 / SMALLEST_EDGE_KM}D)" for km in coords
    )
    return " | ".join(
        f"shiftleft({idx}, {i * _BITS_PER_AXIS})" for i, idx in enumerate(indices)
    )


def _touches_surface() -> Column:
    centre_norm_sq = _sum_of_squares_sql(
        f"(cube_{axis} + 0.5D) * edge" for axis in AXES
    )
    half_diag = f"edge * {math.sqrt(3) / 2}D"
    return expr(
        f"abs(sqrt({centre_norm_sq}) - {EARTH_RADIUS_KM}D) <= {half_diag} + {MARGIN_KM}D"
    )


def _sum_of_squares_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(f'pow({term}, 2D)' for term in terms)})"
