"""Categorical features of a reading, each encoded as a small non-null integer."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    least,
    lit,
    log2,
    lower,
    pmod,
    trim,
    when,
    zeroifnull,
)

from haulscope.functions.clock import is_utc_weekend, utc_hour_of_day
from haulscope.functions.geo import is_fix, map_cell
from haulscope.functions.numbers import finite_or_null

# Known tracker statuses, in lower case. All other values share one additional category.
TRAFFIC_STATUSES = ("clear", "moderate", "heavy", "diverted")
SHIPMENT_STATUSES = ("loading", "in transit", "delivered")

UNKNOWN = -1

_LAST_WAIT_BAND = 16


def combined_status() -> Column:
    """Encode traffic and shipment status as a feature cross, after trimming and lowercasing."""
    traffic = _encode_category("traffic_status", TRAFFIC_STATUSES)
    return traffic * (len(SHIPMENT_STATUSES) + 1) + _encode_category(
        "shipment_status", SHIPMENT_STATUSES
    )


def time_slot(time_col: str = "event_time") -> Column:
    """Encode the UTC hour of day as 0 to 23 on weekdays and 24 to 47 at weekends."""
    return _or_unknown(
        utc_hour_of_day(time_col) + 24 * is_utc_weekend(time_col).cast("int")
    )


def grid_cell(cells_per_degree: int) -> Column:
    """Encode a reading's position as a grid cell ID."""
    y, x = map_cell(cells_per_degree)
    grid_width = 360 * cells_per_degree
    cell_id = (y + 90 * cells_per_degree) * grid_width + pmod(x, lit(grid_width))
    return _or_unknown(when(is_fix(), cell_id))


def wait_band() -> Column:
    """Bucket waiting time on a log scale, with two bands per doubling."""
    wait = finite_or_null(col("waiting_time").cast("double"))
    band = least(floor(2 * log2(wait + 1)), lit(_LAST_WAIT_BAND))
    return _or_unknown(when(wait >= 0, band))


def utilization_band() -> Column:
    """Bucket utilization into bands of 20 percentage points."""
    utilization = col("asset_utilization")
    return _or_unknown(when(utilization.between(0, 100), floor(utilization / 20)))


def _encode_category(column: str, categories: Sequence[str]) -> Column:
    return zeroifnull(array_position(lit(list(categories)), lower(trim(column)))).cast(
        "int"
    )


def _or_unknown(category: Column) -> Column:
    return coalesce(category.cast("int"), lit(UNKNOWN))
