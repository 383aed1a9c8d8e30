"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cardscreen import Rules
from cardscreen.functions import geo, keys, numbers, text, times
from cardscreen.operators.positions import speed_between
from cardscreen.schemas import LEDGER_SCHEMA
from tests.building import collect_by_seq, make_df, payment, collect_tuples

POINTS = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def evaluate(spark, function, values, data_type="string"):
    return collect_by_seq(
        make_df(spark, f"seq int, v {data_type}", enumerate(values)), function(col("v"))
    )


def test_parses_both_timestamp_formats_with_optional_zero_padding(spark):
    timestamps = [
        "01-02-2018 09:05:00",
        "1-2-2018 9:5:0",
        "2018-02-01 09:05:00",
        "2018-2-1 9:5:0",
    ]
    expected = datetime(2018, 2, 1, 9, 5, tzinfo=timezone.utc)
    assert evaluate(spark, times.parse_time, timestamps) == [expected] * 4


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    invalid = [
        "31-02-2018 10:00:00",
        "29-02-2023 10:00:00",
        "01-01-2018 24:00:00",
        "01-01-2018 23:59:60",
        "01-01-0000 00:00:00",
        "01-01-18 10:00:00",
        "01-01-2018",
        "01/01/2018 10:00:00",
        "2018-01-01T10:00:00",
        " 01-01-2018 10:00:00",
        "01-01-2018 10:00:00\n",
        "01-01-2018 10:00:00 PM",
        "",
        None,
    ]
    assert evaluate(spark, times.parse_time, invalid) == [None] * len(invalid)


def test_timestamp_round_trip_preserves_24_hour_time_and_extreme_years(spark):
    timestamps = ["0001-01-01 00:30:00", "1582-10-10 12:30:00", "9999-12-31 23:59:59"]
    assert (
        evaluate(spark, lambda v: times.format_time(times.parse_time(v)), timestamps)
        == timestamps
    )


def test_calendar_periods_use_utc(spark):
    timestamp = lit(datetime(2023, 12, 31, 23, 59, 59, tzinfo=timezone.utc))
    periods = [
        f(timestamp)
        for f in (times.utc_day, times.utc_week, times.utc_month, times.utc_hour)
    ]
    expected = (date(2023, 12, 31), date(2023, 12, 25), date(2023, 12, 1), 23)
    assert collect_tuples(spark.range(1), *periods) == [expected]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"12.5": 12.5, " -1e2 ": -100.0, "+.5": 0.5, "7.": 7.0, "007": 7.0}
    invalid = ["NaN", "Infinity", "1e999", "12,50", "1d", "0x10", "1 2", ".", "", None]
    parsed = evaluate(spark, numbers.parse_decimal, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_accepts_only_32_bit_integers(spark):
    parsed = evaluate(
        spark, numbers.parse_integer, ["-1", "200", "1.5", "null", "", "2147483648"]
    )
    assert parsed == [-1, 200, None, None, None, None]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text('\\N,0541\r\n" é\N{BYTE ORDER MARK}'), min_size=40))
def test_escaped_fields_round_trip_and_contain_no_delimiters(spark, values):
    escaped = evaluate(spark, text.escape_field, values)
    assert not set("".join(escaped)) & set(",\r\n")
    assert evaluate(spark, text.unescape_field, escaped) == values


def test_row_key_requires_all_three_fields(spark):
    df = make_df(
        spark, LEDGER_SCHEMA, [payment(0, seq=1), payment(0, seq=2, pos_id=None)]
    )
    assert collect_by_seq(df, keys.row_key()) == ["c~t~2024-01-15 11:30:00", None]


def compute_distances(spark, pairs):
    point_type = "struct<lat: double, lon: double>"
    df = make_df(
        spark,
        f"seq int, a {point_type}, b {point_type}",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    return collect_by_seq(df, geo.great_circle_km(col("a"), col("b")))


def test_known_distances(spark):
    pairs = [
        ((0.0, 0.0), (0.0, 1.0)),
        ((0.0, 179.5), (0.0, -179.5)),
        ((25.22, 0.0), (-25.22, 180.0)),
        ((25.22, 0.0), (25.22, 0.0)),
        ((0.0, 0.0), None),
    ]
    *distances_km, same_point_km, null_point_km = compute_distances(spark, pairs)
    assert distances_km == pytest.approx(
        [111.18957696, 111.18957696, 180 * 111.18957696]
    )
    assert (same_point_km, null_point_km) == (0.0, None)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(POINTS, POINTS), min_size=30))
def test_distance_is_symmetric_and_matches_python_implementation(spark, pairs):
    distances = compute_distances(spark, pairs)
    assert distances == compute_distances(spark, [(b, a) for a, b in pairs])
    assert distances == pytest.approx(
        [speed_between((0, *a), (1, *b)) for a, b in pairs], abs=1e-3
    )


def test_speed_is_never_nan(spark):
    rows = [(1, None, 0), (2, 0.0, 0), (3, 5.0, 0), (4, 5.0, 10)]
    df = make_df(spark, "seq int, km double, seconds long", rows)
    assert collect_by_seq(df, geo.travel_speed(col("km"), col("seconds"))) == [
        0,
        0,
        math.inf,
        0.5,
    ]


@pytest.mark.parametrize(
    "setting", [{"recent_n": 0}, {"sigmas": -1}, {"max_speed": -0.1}]
)
def test_rejects_invalid_rule_settings(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
