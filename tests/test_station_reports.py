"""Tests for station reports, using small synthetic datasets with hand-calculated results."""

from datetime import datetime, timedelta

import pytest

from tallyard.analytics import station_areas, station_history
from tests.building import READINGS_SCHEMA, create_df
from tests.comparing import to_sorted_rows

STATIONS_SCHEMA = (
    "station_id bigint, longitude double, latitude double, district string"
)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 23:00 on Sunday, 2024-03-03."""
    return datetime(2024, 3, 3, 23) + timedelta(minutes=minutes)


@pytest.fixture
def history(spark):
    """Readings for a station that is full on Sunday night, including intervals of 120 and 121 minutes."""
    readings = [
        (0, 6, 3),
        (30, 9, 0),
        (30, 9, 0),
        (150, 9, 0),
        (180, 4, 5),
        (301, 9, 0),
    ]
    return create_df(
        spark,
        READINGS_SCHEMA,
        [(1, str(used), str(free), at(t)) for t, used, free in readings],
    )


def test_full_episode_continues_across_exact_two_hour_interval(history):
    assert to_sorted_rows(station_history.find_full_episodes(history)) == [
        (1, at(30), at(150), 2, at(180)),
        (1, at(301), at(301), 1, None),
    ]


def test_waiting_times_exclude_open_episodes(history):
    assert to_sorted_rows(station_history.waiting_times(history)) == [
        (1, 1, 150, 150, 75)
    ]


def test_reporting_gaps_include_only_intervals_over_two_hours(history):
    assert to_sorted_rows(station_history.find_reporting_gaps(history)) == [
        (1, at(180), at(301), 7_260)
    ]


def test_time_weighted_criticality_caps_state_duration_at_two_hours(history):
    assert to_sorted_rows(station_history.time_weighted_criticality(history)) == [
        (1, "Mon", "0", 3_600, 3_600, 1.0),
        (1, "Mon", "1", 3_600, 3_600, 1.0),
        (1, "Mon", "2", 3_600, 0, 0.0),
        (1, "Mon", "3", 3_600, 0, 0.0),
        (1, "Mon", "4", 3_540, 3_540, 1.0),
        (1, "Mon", "5", 3_600, 3_600, 1.0),
        (1, "Mon", "6", 60, 60, 1.0),
        (1, "Sun", "23", 3_600, 1_800, 0.5),
    ]


def test_timeslot_flows_exclude_changes_across_reporting_gaps(history):
    assert to_sorted_rows(station_history.timeslot_flows(history)) == [
        (1, "Mon", "1", 1, 0, 0),
        (1, "Mon", "2", 1, 0, 5),
        (1, "Sun", "23", 1, 3, 0),
    ]


def test_hourly_snapshots_require_reading_under_two_hours_old(history):
    expected = [(0, 0, 6), (60, 30, 9), (120, 30, 9), (180, 180, 4), (240, 180, 4)]
    expected += [(360, 301, 9), (420, 301, 9)]
    assert to_sorted_rows(station_history.hourly_snapshots(history)) == [
        (1, at(snapshot_minute), at(reading_minute), used, 9 - used)
        for snapshot_minute, reading_minute, used in expected
    ]


@pytest.fixture
def area(spark):
    """Readings and metadata for stations along a meridian, where 0.001 degrees is about 111 m.

    Stations 1, 2 and the distant 5 are full. Station 3 has free slots but a faulty sensor, and 4 is empty.
    """
    slots = {
        1: ("9", "0"),
        2: ("8", "0"),
        3: ("n/a", "4"),
        4: ("0", "7"),
        5: ("6", "0"),
    }
    readings = [
        (station_id, *values, at(t))
        for station_id, values in slots.items()
        for t in (0, 60)
    ]
    locations = [
        (1, 0.0, "A"),
        (2, 0.002, "A"),
        (3, 0.003, "A"),
        (4, 0.01, "B"),
        (5, 1.0, None),
    ]
    stations = [
        (station_id, 0.0, latitude, district)
        for station_id, latitude, district in locations
    ]
    return create_df(spark, READINGS_SCHEMA, readings), create_df(
        spark, STATIONS_SCHEMA, stations
    )


def get_sunday_rows(report_df) -> list[tuple]:
    return to_sorted_rows(
        report_df.filter("dayofweek = 'Sun'").drop("dayofweek", "hour", "criticality")
    )


def test_alternative_is_nearest_station_with_free_slots(area):
    actual = get_sunday_rows(station_areas.find_nearby_alternatives(*area))
    assert actual == [(1, 3, 334), (2, 3, 111), (5, None, None)]


def test_rebalancing_excludes_destinations_with_faulty_sensors(area):
    actual = get_sunday_rows(station_areas.suggest_rebalancing_moves(*area))
    assert actual == [(1, 4, 1_112), (2, 4, 890), (5, None, None)]


def test_nearby_full_stations_form_hotspot(area):
    assert get_sunday_rows(station_areas.find_hotspots(*area)) == [
        (1, 1, 2),
        (2, 1, 2),
        (5, 5, 1),
    ]


def test_busy_stations_are_paired_within_district(area):
    assert to_sorted_rows(station_areas.top_concurrently_busy_pairs(*area)) == [
        ("A", 1, 1, 2, 2)
    ]


def test_rollup_distinguishes_null_district_from_grand_total(area):
    totals_df = station_areas.district_criticality_rollup(*area).filter(
        "level IN ('all', 'district')"
    )
    assert to_sorted_rows(totals_df.drop("dayofweek", "hour")) == [
        ("all", None, 5, 10, 6, 0.6),
        ("district", "A", 3, 6, 4, 4 / 6),
        ("district", "B", 1, 2, 0, 0.0),
        ("district", None, 1, 2, 2, 1.0),
    ]


def test_availability_excludes_stations_with_unknown_state(area):
    rows = to_sorted_rows(station_areas.district_availability(*area))
    assert [(district, *counts) for district, ts, *counts in rows if ts == at(0)] == [
        ("A", 2, 2, 17, 0),
        ("B", 1, 0, 0, 7),
        (None, 1, 1, 6, 0),
    ]
