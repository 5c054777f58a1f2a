"""Tests for column expressions on hand-picked values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabshare.functions import geo, numeric, times
from cabshare.sources.storage import literal_table
from tests.made_up import INVALID_TIMESTAMPS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(request, spark, settings):
    """Return a helper that evaluates a column function on a list of values, with and without ANSI mode."""
    settings({"spark.sql.ansi.enabled": request.param})

    def evaluate(function, values, data_type="double") -> list:
        df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function("value")).collect()]

    return evaluate


def test_parse_time_reads_iso_strings_as_wall_clock_time(apply):
    iso_strings = [
        "2010-03-14 02:30:00",
        "2010-03-14T02:30:00",
        " 2010-03-14 02:30:00.000\t",
    ]
    assert (
        apply(times.parse_time, iso_strings, "string")
        == [datetime(2010, 3, 14, 2, 30)] * 3
    )


def test_parse_time_returns_null_for_invalid_strings(apply):
    malformed = [
        "2010-01-05",
        "2010-1-5 8:00:00",
        "2010-01-05 08:00:0 ",
        "2010-01-05 08:00:0Z",
    ]
    assert set(
        apply(times.parse_time, [None, *INVALID_TIMESTAMPS, *malformed], "string")
    ) == {None}


def test_parse_time_leaves_timestamps_unchanged(apply):
    timestamp = datetime(2010, 1, 5, 8, 0, 0, 250_000)
    assert apply(times.parse_time, [timestamp], "timestamp_ntz") == [timestamp]


def test_dst_transition_day_has_24_wall_clock_hours(apply):
    days = [datetime(2010, 3, 14), datetime(2010, 3, 15)]
    start_micros, end_micros = apply(times.wall_clock_micros, days, "timestamp_ntz")
    assert end_micros - start_micros == 24 * 3600 * 1_000_000


def test_floor_and_truncation_differ_for_negative_values(apply):
    values = [-73.987, -74.0, -0.009, 0.009, 40.73]
    assert apply(geo.grid_cell_floor, values) == [-7399, -7400, -1, 0, 4072]
    assert apply(geo.grid_cell_trunc, values) == [-7398, -7400, 0, 0, 4072]


@pytest.mark.parametrize("function", [geo.grid_cell_floor, geo.grid_cell_trunc])
def test_grid_cell_is_null_for_invalid_coordinates(apply, function):
    assert set(apply(function, [None, math.nan, math.inf, -math.inf, 1e12, -1e12])) == {
        None
    }


def test_unknown_rounding_mode_raises(spark):
    with pytest.raises(ValueError, match="rounding"):
        geo.grid_cell("x", "nearest")


def test_distance_buckets(apply):
    expected = {
        None: "unknown",
        -1.0: "short",
        1.99: "short",
        2.0: "medium",
        8.0: "long",
    }
    assert apply(numeric.distance_bucket, [*expected, math.nan]) == [
        *expected.values(),
        "long",
    ]


def test_default_distance_applies_only_to_null_coordinates(apply):
    def distance_from_origin(latitude):
        return geo.planar_distance_or_default(
            latitude, F.lit(4.0), F.lit(0.0), F.lit(0.0)
        )

    valid_result, null_result, nan_result = apply(
        distance_from_origin, [3.0, None, math.nan]
    )
    assert (valid_result, null_result) == (5.0, 9999.0) and math.isnan(nan_result)


def test_file_month_requires_exact_file_name_pattern(apply):
    names = [
        "trips_2010-07.parquet",
        "trips_2010-13.parquet",
        "old_trips_2010-07.parquet",
    ]
    months = apply(
        lambda name: times.file_month_columns(name)["file_month"], names, "string"
    )
    assert months == [7, None, None]
