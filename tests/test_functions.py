"""Test column expressions against Python's built-in parsers and formatters."""

import csv
import io
import math
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from haulscope.functions import clock, geo, numbers, parsing, text
from tests.comparison import assert_rows_equal

NAN, INF = float("nan"), float("inf")


def assert_maps_values(spark, data_type, column_fn, expected):
    """Assert that ``column_fn`` maps each input of type ``data_type`` to its expected output.

    ``expected`` is a dict or an iterable of ``(input, output)`` pairs.
    """
    cases = list(expected.items() if isinstance(expected, dict) else expected)
    df = spark.createDataFrame(
        [(n, v) for n, (v, _) in enumerate(cases)], f"n int, value {data_type}"
    )
    assert_rows_equal(
        df.select("n", column_fn(col("value"))),
        [(n, v) for n, (_, v) in enumerate(cases)],
    )


def test_parse_double_accepts_only_decimals_nan_and_infinity(spark):
    accepted = {
        " 1.5 ": 1.5,
        "2e1": 20.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "NaN": NAN,
        "-nan": NAN,
    }
    accepted |= {"inf": INF, "-Infinity": -INF, " +INF": INF, "1e999": INF}
    rejected = [
        "",
        " ",
        "n/a",
        "12 min",
        "14,5",
        "80.5%",
        "1d",
        "0x1p3",
        "1_000",
        "1\n",
        "٣",
        ".",
        None,
    ]
    assert_maps_values(
        spark, "string", parsing.parse_double, accepted | dict.fromkeys(rejected)
    )


def test_parse_integer_accepts_only_digits_in_int32_range(spark):
    accepted = {" 1 ": 1, "+2": 2, "-0": 0, "007": 7, "-2147483648": -(2**31)}
    rejected = ["1.0", "1e0", "yes", "2147483648", "\t1", "", None]
    assert_maps_values(
        spark, "string", parsing.parse_integer, accepted | dict.fromkeys(rejected)
    )


def test_parse_timestamp_rejects_out_of_range_and_malformed_values(spark):
    accepted = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)}
    out_of_range = [
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-1-1 0:0:0",
        "2024-01-01T00:00:00",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00.5",
    ]
    assert_maps_values(
        spark,
        "string",
        parsing.parse_timestamp,
        accepted | dict.fromkeys(out_of_range + malformed),
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\ü🚧'), min_size=1, max_size=13),
        min_size=20,
        max_size=60,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    assert_maps_values(
        spark,
        "string",
        parsing.split_csv_line,
        [(to_csv_line(fields), fields) for fields in rows],
    )


def test_split_csv_line_preserves_very_long_quoted_field(spark):
    long_field = 'stop, "go" ' * 50_000
    assert_maps_values(
        spark,
        "string",
        parsing.split_csv_line,
        {'a,"' + long_field.replace('"', '""') + '"': ["a", long_field]},
    )


def test_half_up_and_half_even_rounding_differ_only_on_ties(spark):
    inexact_tie = (14.3 + 14.35) / 2
    values = [0.125, -0.125, 2.675, inexact_tie, 0.1249, NAN, INF, None]
    half_up = [0.13, -0.13, 2.68, 14.33, 0.12, NAN, INF, None]
    half_even = [0.12, -0.12, 2.68, 14.32, 0.12, NAN, INF, None]
    assert_maps_values(
        spark, "double", numbers.round_half_up, zip(values, half_up, strict=True)
    )
    assert_maps_values(
        spark, "double", numbers.round_half_even, zip(values, half_even, strict=True)
    )


def test_format_tenths_rounds_exact_binary_value(spark):
    half_steps = [step / 20 for step in range(-3600, 3601)]
    adjacent_floats = [
        math.nextafter(value, direction)
        for value in half_steps[::7]
        for direction in (-INF, INF)
    ]
    values = [*half_steps, *adjacent_floats, -0.0, -0.04]
    assert_maps_values(
        spark,
        "double",
        text.format_tenths,
        [(value, f"{value:.1f}") for value in values],
    )


def test_format_average_uses_one_or_two_decimal_places(spark):
    values = [12.0, 7.25, 7.5, 0.0, -1.0, 100.0, 12345678.9, NAN, INF, -INF]
    assert_maps_values(
        spark, "double", text.format_average, [(value, str(value)) for value in values]
    )


def test_calendar_functions_use_utc_regardless_of_session_time_zone(spark):
    sunday_night = datetime(2024, 3, 3, 23, 59, 59, 999999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    timestamps = [sunday_night, before_epoch]
    for column_fn, expected in {
        clock.utc_day: [date(2024, 3, 3), date(1969, 12, 31)],
        clock.utc_week_start: [date(2024, 2, 26), date(1969, 12, 29)],
        clock.utc_hour_of_day: [23, 23],
        clock.is_utc_weekend: [True, False],
    }.items():
        assert_maps_values(
            spark, "timestamp", column_fn, zip(timestamps, expected, strict=True)
        )


def test_great_circle_distance_handles_poles_and_antimeridian(spark):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.0, 10.0, 89.0, -170.0),
        (0.0, 0.0, 0.0, 180.0),
        (1.0, None, 1.0, 1.0),
    ]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    assert_rows_equal(
        df.select(geo.great_circle_km(*"abcd")),
        [(km_per_degree,), (2 * km_per_degree,), (180 * km_per_degree,), (None,)],
    )
