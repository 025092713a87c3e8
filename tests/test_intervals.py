"""Test boundary conditions for interval overlaps, sessionization and as-of joins."""

from datetime import date

import pytest

from meterhouse.operators.intervals import (
    active_per_minute,
    join_as_of,
    merge_sessions,
    build_session_fragments,
)
from tests.samples import at, create_df, collect_sorted_rows


def make_timestamp(time: str):
    return at(f"2026-03-08 {time}")


def test_active_per_minute_includes_start_and_excludes_end(spark):
    intervals = [
        ("a", make_timestamp("02:00"), make_timestamp("02:02")),
        ("a", make_timestamp("02:00:00.000001"), make_timestamp("02:02:00.000001")),
        ("a", make_timestamp("05:00"), make_timestamp("05:00")),
        ("a", make_timestamp("06:00:10"), make_timestamp("06:00:50")),
        (None, at("2009-01-01"), make_timestamp("00:01")),
        (None, make_timestamp("23:59"), at("2040-01-01")),
        (None, at("2030-01-01"), at("2040-01-01")),
    ]
    df = create_df(spark, intervals, "g string, begin timestamp_ntz, end timestamp_ntz")
    counts_df = active_per_minute(
        df, "begin", "end", ["g"], date(2026, 3, 8), date(2026, 3, 9)
    )
    assert collect_sorted_rows(counts_df) == [
        (None, make_timestamp("00:00"), 1),
        (None, make_timestamp("23:59"), 1),
        ("a", make_timestamp("02:00"), 1),
        ("a", make_timestamp("02:01"), 2),
        ("a", make_timestamp("02:02"), 1),
    ]


def test_gap_equal_to_timeout_does_not_split_session(spark):
    times = ["01:45", "02:15", "02:15", "02:45:00.000001", "03:10"]
    events_df = create_df(
        spark, [(1, make_timestamp(time)) for time in times], "g int, t timestamp_ntz"
    )
    assert collect_sorted_rows(
        merge_sessions(build_session_fragments(events_df, "t", ["g"], 30), ["g"], 30)
    ) == [
        (1, make_timestamp("01:45"), make_timestamp("02:15"), 3),
        (1, make_timestamp("02:45:00.000001"), make_timestamp("03:10"), 2),
    ]


def test_nested_fragment_does_not_split_session(spark):
    intervals = [("01:00", "09:00", 50), ("02:00", "02:00", 1), ("09:20", "09:25", 2)]
    fragments_df = create_df(
        spark,
        [
            (1, make_timestamp(start), make_timestamp(end), event_count)
            for start, end, event_count in intervals
        ],
        "g int, first timestamp_ntz, last timestamp_ntz, events long",
    )
    sessions_df = merge_sessions(fragments_df, ["g"], 30)
    assert collect_sorted_rows(sessions_df) == [
        (1, make_timestamp("01:00"), make_timestamp("09:25"), 53)
    ]


@pytest.mark.usefixtures("either_join")
def test_join_as_of_matches_each_fact_to_its_effective_version(spark):
    facts_df = create_df(
        spark, [(1, 9), (1, 10), (1, 19), (1, 20), (1, 99), (2, 50)], "k int, t int"
    )
    version_rows = [(1, 10, 5), (1, 20, 3), (1, 20, 4), (None, 0, 9)]
    versions_df = create_df(spark, version_rows, "k int, since int, id int")
    joined_df = join_as_of(facts_df, "t", versions_df, "k", ["since", "id"])
    assert collect_sorted_rows(joined_df, "k", "t", "id") == [
        (1, 9, None),
        (1, 10, 5),
        (1, 19, 5),
        (1, 20, 4),
        (1, 99, 4),
        (2, 50, None),
    ]
