"""String formatting for labels, alerts and report lines."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    isnan,
    lit,
    rint,
    when,
)


def format_template(template: str, *values: Column) -> Column:
    """Substitute a value for each ``{}`` in ``template``; return null if any value is null.

    Unlike ``format_string``, this does not reparse the template for every row.
    """
    prefix, *suffixes = map(lit, template.split("{}"))
    return concat(prefix, *chain.from_iterable(zip(values, suffixes, strict=True)))


def format_average(value: Column) -> Column:
    """Format a rounded average for reports: ``12.0``, ``7.25``, ``nan``, ``inf`` or ``-inf``."""
    return (
        when(isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .otherwise(call_function("format_number", value, lit("0.0#")))
    )


def format_tenths(value: Column) -> Column:
    """Format degrees to one decimal, rounding the binary value half to even and keeping its sign.

    ``format_string('%.1f')`` rounds the shortest decimal representation instead, turning 0.15
    (stored as 0.1499...) into 0.2 and 0.25 into 0.3, whereas this returns 0.1 and 0.2.
    ``format_number`` is exact but slow, so it is used only when ``value * 10`` is a rounding tie.
    """
    tenths = value * 10
    rounded = rint(tenths)
    is_tie = F.abs(tenths - rounded) == 0.5
    return when(is_tie, format_number(value, 1)).otherwise(
        (rounded / 10).cast("string")
    )
