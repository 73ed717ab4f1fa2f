"""Station criticality queries: when and where stations are full."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics import criticality, station_areas, timeslot_reports
from tallyard.filesystem import Location
from tallyard.incremental.stations import DailyOccupancy, TimeslotCounts
from tallyard.jobs import station_criticality
from tallyard.plans.backfill import backfill_stream, backfill_table
from tallyard.sources.tables import read_table, export_lines_to_files
from tallyard.streaming.stations import (
    CriticalityReportStream,
    SlidingCriticalityStream,
)
from tallyard.workspace import new_scratch_path

TIMESLOT_VIEW = "station_timeslots"


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def _load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def station_criticality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the criticality job on a config file and TSV inputs to write the sorted CSV report."""
    scratch_dir = Location(spark, new_scratch_path(spark, "criticality"))
    config = station_criticality.Config(
        input_register=export_lines_to_files(spark, data_dir, "register_tsv_lines"),
        input_stations=export_lines_to_files(spark, data_dir, "station_tsv_lines"),
        output_results=(scratch_dir / "report").path,
    )
    config_file = scratch_dir / "criticality_cfg.json"
    config_file.create_text(json.dumps(asdict(config)))
    return station_criticality.run(spark, config_file.path)


def criticality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted report of critical time slots from the stored tables."""
    return criticality.criticality_report(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


def criticality_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select critical time slots from the ``station_timeslots`` view, which stays registered."""
    readings_df = _load_readings(spark, data_dir)
    stations_df = _load_stations(spark, data_dir)
    criticality.register_timeslot_view(readings_df, stations_df, TIMESLOT_VIEW)
    return spark.sql(
        f"SELECT * FROM {TIMESLOT_VIEW} WHERE criticality >= :limit",
        args={"limit": criticality.DEFAULT_LIMIT_PERCENT / 100},
    )


def station_timeslot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each station is full or empty in each time slot of the week."""
    return timeslot_reports.timeslot_profile(_load_readings(spark, data_dir))


def criticality_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report size at each criticality threshold."""
    return timeslot_reports.sweep_criticality_thresholds(
        _load_readings(spark, data_dir)
    )


def station_worst_timeslot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most critical time slot and its number of critical time slots."""
    return timeslot_reports.worst_timeslots(_load_readings(spark, data_dir))


def station_critical_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each station's consecutive critical hours into periods for shift planning."""
    return timeslot_reports.find_critical_periods(_load_readings(spark, data_dir))


def criticality_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical time slots with confidence intervals to show small-sample uncertainty."""
    return timeslot_reports.confidence_bounds(_load_readings(spark, data_dir))


def criticality_valid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck critical time slots using only valid values to detect faulty sensors."""
    return timeslot_reports.recheck_with_valid_values(_load_readings(spark, data_dir))


def criticality_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's criticality week over week."""
    return timeslot_reports.weekly_change(_load_readings(spark, data_dir))


def criticality_sample_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide criticality from a 10% random sample of the readings."""
    return timeslot_reports.estimate_criticality_from_sample(
        _load_readings(spark, data_dir)
    )


def district_criticality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up criticality by district, weekday and hour, with subtotals and a grand total."""
    return station_areas.district_criticality_rollup(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


def district_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's full stations and free slots at every hourly snapshot."""
    readings_df = _load_readings(spark, data_dir)
    stations_df = _load_stations(spark, data_dir)
    return station_areas.district_availability(readings_df, stations_df)


def stations_full_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten station pairs per district that are most often full in the same hour."""
    return station_areas.top_concurrently_busy_pairs(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


def station_nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each critical time slot, find the nearest non-critical station within 1 km."""
    return station_areas.find_nearby_alternatives(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


def station_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each critical time slot, find the nearest station within 2 km that is often empty then."""
    return station_areas.suggest_rebalancing_moves(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


def critical_station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of neighbouring stations that are critical at the same weekday and hour."""
    return station_areas.find_hotspots(
        _load_readings(spark, data_dir), _load_stations(spark, data_dir)
    )


def criticality_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time slots that became, remained or stopped being critical after the latest load."""
    return backfill_table(TimeslotCounts, _load_readings(spark, data_dir), "load_date")


def daily_occupancy_late_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per station after merging the latest load, including late data."""
    return backfill_table(DailyOccupancy, _load_readings(spark, data_dir), "load_date")


def stream_criticality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming criticality report after replaying all readings."""
    stations_df = _load_stations(spark, data_dir)
    return backfill_stream(
        CriticalityReportStream, spark, data_dir, stations=stations_df
    )


def stream_sliding_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each station's critical three-hour sliding windows."""
    return backfill_stream(SlidingCriticalityStream, spark, data_dir)
