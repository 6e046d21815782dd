"""Business rules for stuck and delayed assets, and alert message templates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from haulscope.functions.text import format_template

# Status values used by the rules. Matching is exact, including case and whitespace.
HEAVY_TRAFFIC = "Heavy"
IN_TRANSIT = "In Transit"
DELIVERED = "Delivered"
NO_REASON = "None"

# Columns that determine whether an asset is stuck.
STATUS_COLUMNS = ("traffic_status", "shipment_status")

# A tracker that sends no readings for longer than this is assumed to be switched off.
MAX_GAP_SECONDS = 1800

# Alert types and message templates. Dispatchers and log consumers match on these strings.
RAISED = "CRITICAL"
CLEARED = "INFO"
RAISED_MESSAGE = "CRITICAL ALERT: Asset {} is stuck in Heavy Traffic while In Transit!"
CLEARED_MESSAGE = "INFO: Asset {} traffic has cleared."
WINDOW_REPORT_LINE = "WINDOW REPORT: Asset={} | AvgWait={} | Time={}"


def is_heavy() -> Column:
    """Check whether traffic is heavy; never null."""
    return col("traffic_status").eqNullSafe(HEAVY_TRAFFIC)


def is_in_transit() -> Column:
    """Check whether the shipment is in transit; never null."""
    return col("shipment_status").eqNullSafe(IN_TRANSIT)


def is_critical() -> Column:
    """Check whether an asset is stuck in heavy traffic while in transit; never null."""
    return is_heavy() & is_in_transit()


def is_delayed() -> Column:
    """Check whether the delay flag is exactly 1; never null."""
    return col("logistics_delay").eqNullSafe(1)


def has_reason() -> Column:
    """Check whether the delay reason is neither null nor the placeholder value."""
    reason = col("logistics_delay_reason")
    return reason.isNotNull() & (reason != NO_REASON)


def alert_columns(critical: Column) -> tuple[Column, Column]:
    """Return ``alert_type`` and ``message`` for an asset that has just entered the given state."""
    asset_id = col("asset_id")
    return (
        when(critical, RAISED).otherwise(CLEARED).alias("alert_type"),
        when(critical, format_template(RAISED_MESSAGE, asset_id))
        .otherwise(format_template(CLEARED_MESSAGE, asset_id))
        .alias("message"),
    )
