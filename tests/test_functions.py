"""Test column expressions against Python's decimal, datetime and csv modules."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterhouse.functions import cells, clock, numbers
from meterhouse.functions.records import decode, parse_row_json, to_row_json
from meterhouse.sources.files import with_cells
from meterhouse.tables import RAW_TRIP_SCHEMA
from tests.samples import (
    NAN,
    at,
    create_df,
    raw_trips,
    collect_rows,
    trip,
    collect_column,
)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

AMOUNTS = st.lists(
    st.floats(-1e8, 1e8)
    | st.integers(-(10**12), 10**12).map(lambda steps: steps * 5 / 10**7),
    min_size=50,
    max_size=200,
)
CSV_FIELDS = st.text('a ,"\\é#', max_size=5)
ROUNDING_EDGE_CASES = [
    0.0,
    -0.0,
    1.005,
    -1.005,
    2.675,
    0.0049995,
    0.00499949,
    0.29,
    1234567890123.45,
]


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def round_to_six_places(amount: float) -> Decimal:
    return round_half_up(Decimal(repr(amount)), 6)


@few_examples
@given(amounts=AMOUNTS)
def test_scaling_and_summing_match_decimal_arithmetic(spark, amounts):
    amounts = amounts + ROUNDING_EDGE_CASES
    decimals = [round_to_six_places(amount) for amount in amounts]
    df = create_df(spark, zip(amounts), "x double")
    assert collect_column(df, numbers.to_millionths("x")) == [
        value * 10**6 for value in decimals
    ]
    cents_df = df.select(numbers.to_cents("x").alias("c"))
    assert collect_column(cents_df, numbers.from_cents("c", 18)) == [
        round_half_up(value, 2) for value in decimals
    ]
    assert collect_column(df, numbers.exact_sum("x")) == [sum(decimals)]


def test_exact_sums_handle_millionths_beyond_long_range(spark):
    df = create_df(spark, [(9e12 + 0.25, 9 * 10**18 + 1)] * 4, "x double, m long")
    assert collect_rows(df, numbers.exact_sum("x"), numbers.sum_of_millionths("m")) == [
        (Decimal("36000000000001"), Decimal("36000000000000.000004"))
    ]


def test_rounded_mean_rounds_once_half_away_from_zero(spark):
    just_under_half_a_cent = Decimal("1004999999999.999999"), 10**12
    cases = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        just_under_half_a_cent,
        (None, 1),
    ]
    df = create_df(spark, cases, "total decimal(28,6), n long")
    means = collect_column(df, numbers.rounded_mean("total", "n", 10))
    assert means == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None]


def test_to_fixed_decimal_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        spark.range(1000, 1001).select(numbers.to_fixed_decimal("id", 5)).collect()


def test_to_int_rounds_half_to_even(spark):
    df = create_df(spark, zip([0.4, 1.5, 2.5, 2.7, -0.5, NAN, None]), "x double")
    assert collect_column(df, numbers.to_int("x")) == [0, 2, 2, 3, 0, None, None]


@few_examples
@given(
    timestamps=st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), min_size=50
    )
)
def test_calendar_features_ignore_session_time_zone(spark, timestamps):
    timestamps = timestamps + [at("2026-03-08 02:30"), at("2025-11-02 01:59:59.999999")]
    start = at("2026-03-08 01:30")
    actual = collect_rows(
        create_df(spark, zip(timestamps), "t timestamp_ntz"),
        clock.date_of("t"),
        clock.day_name("t"),
        clock.is_weekend("t"),
        clock.floor_time("t", 15),
        clock.micros_between(clock.timestamp_ntz_literal(start), "t"),
    )
    assert actual == [
        (
            ts.date(),
            ts.strftime("%A"),
            ts.isoweekday() > 5,
            ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0),
            (ts - start) // timedelta(microseconds=1),
        )
        for ts in timestamps
    ]


def test_day_part_changes_at_boundary_hours(spark):
    hours = [0, 4, 5, 11, 12, 16, 17, 20, 21, 23]
    df = create_df(
        spark, [(datetime(2026, 1, 5, hour, 59),) for hour in hours], "t timestamp_ntz"
    )
    labels = ["Night", "Morning", "Afternoon", "Evening", "Night"]
    assert collect_column(df, clock.day_part("t")) == [
        label for label in labels for _ in range(2)
    ]


def test_in_period_includes_start_and_excludes_end(spark):
    df = create_df(spark, [(date(2026, 1, day),) for day in (1, 2, 3, 4)], "day date")
    is_in_period = clock.in_period("day", date(2026, 1, 2), date(2026, 1, 4))
    assert collect_column(df, is_in_period) == [False, True, True, False]


def test_decode_uses_default_for_unknown_and_null_codes(spark):
    df = create_df(spark, zip([1, 2, None]), "code int")
    assert collect_column(df, decode(F.col("code"), {1: "one"}, "other")) == [
        "one",
        "other",
        "other",
    ]


def test_json_round_trip_preserves_columns_and_microseconds(spark):
    edge_case_trip = trip(
        "2026-03-08 02:30:00.000001", store_and_fwd_flag='é"\\', extra=float("inf")
    )
    df = raw_trips(
        spark, [edge_case_trip, trip(fare_amount=NAN, tip_amount=0.1 + 0.2), {}]
    )
    json_df = df.select(to_row_json(RAW_TRIP_SCHEMA.names).alias("text"))
    assert all(
        list(json.loads(text)) == RAW_TRIP_SCHEMA.names
        for text in collect_column(json_df, "text")
    )
    parsed_df = json_df.select(parse_row_json("text", RAW_TRIP_SCHEMA).alias("record"))
    assert collect_rows(parsed_df, "record.*") == collect_rows(df)


@few_examples
@given(
    records=st.lists(st.lists(CSV_FIELDS, min_size=2, max_size=5), min_size=30),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_with_cells_parses_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_df(spark, zip(buffer.getvalue().splitlines()), "line string")
    actual = collect_column(
        with_cells(lines_df, "line", 4), F.expr("transform(cells, c -> nvl(c, ''))")
    )
    assert actual == [record if len(record) <= 4 else None for record in records]


def test_with_cells_does_not_truncate_long_fields(spark):
    note = 'said "go", ' * 20_000
    line = '1,"' + note.replace('"', '""') + '"'
    parsed_df = with_cells(create_df(spark, [(line,)], "line string"), "line", 2)
    assert collect_column(parsed_df, "cells") == [["1", note]]


def test_try_parse_returns_null_for_malformed_numbers_and_timestamps(spark):
    # The malformed values are synthetic.
    number_cases = {
        "1e2": 100.0,
        " -.5 ": -0.5,
        "7.": 7.0,
        "12d": None,
        "0x1p3": None,
        "1,5": None,
    }
    number_cases |= {
        "-inf": float("-inf"),
        "NAN": None,
        "1.2.3": None,
        "1 2": None,
        "e": None,
        " ": None,
    }
    df = create_df(spark, zip(number_cases), "text string")
    assert collect_column(df, cells.try_parse_number(F.col("text"))) == list(
        number_cases.values()
    )
    valid = ["2026-03-08T02:30:00.25", "2026-02-07 20:05:09"]
    invalid = [
        "2026-02-30 10:15:00",
        "2026-02-07 24:00:00",
        "2026-02-07",
        "2026-02-07 20:05:09Z",
    ]
    df = create_df(spark, zip(valid + invalid), "text string")
    assert collect_column(df, cells.try_parse_timestamp(F.col("text"))) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]
