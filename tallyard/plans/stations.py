"""Station reading queries: data quality, time series analysis and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics import readings, station_history
from tallyard.jobs import ingest
from tallyard.models import forecasts
from tallyard.models.station_types import cluster_stations
from tallyard.plans.backfill import backfill_stream
from tallyard.sources.station_files import infer_register_types
from tallyard.sources.tables import read_table, read_text_table, export_lines_to_files
from tallyard.streaming.stations import BusyIncidentStream, StationStatusStream
from tallyard.workspace import new_scratch_path


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def register_tsv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest register files into a date-partitioned table; return valid and quarantined rows."""
    output_dir = new_scratch_path(spark, "register-ingest")
    input_path = export_lines_to_files(spark, data_dir, "register_tsv_lines")
    return ingest.run(
        spark, "register", input_path, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def stations_tsv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station list files into a typed table; return valid and quarantined rows."""
    output_dir = new_scratch_path(spark, "station-ingest")
    input_path = export_lines_to_files(spark, data_dir, "station_tsv_lines")
    return ingest.run(
        spark, "stations", input_path, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def register_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each register file from its values."""
    lines_df = read_text_table(
        spark, data_dir, "register_tsv_lines", "file_name", "line"
    )
    return infer_register_types(lines_df)


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with validated slot counts, weekday and hour."""
    return readings.clean_readings(_load_readings(spark, data_dir))


def station_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late readings per station."""
    return readings.feed_quality(_load_readings(spark, data_dir))


def station_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the station list against the readings."""
    stations_df = read_table(spark, data_dir, "stations")
    return readings.audit_station_list(_load_readings(spark, data_dir), stations_df)


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate occupancy quantiles per station and for the whole network."""
    return readings.occupancy_quantiles(_load_readings(spark, data_dir))


def criticality_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute criticality as the fraction of time (not of readings) that a station was full."""
    return station_history.time_weighted_criticality(_load_readings(spark, data_dir))


def station_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a station was full, and when it next had free slots."""
    return station_history.find_full_episodes(_load_readings(spark, data_dir))


def station_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each station stays full and the expected wait when arriving while full."""
    return station_history.waiting_times(_load_readings(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each station's readings."""
    return station_history.find_reporting_gaps(_load_readings(spark, data_dir))


def station_timeslot_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive arrivals and departures per time slot from changes in used slots."""
    return station_history.timeslot_flows(_load_readings(spark, data_dir))


def station_hourly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last known state as of the start of every hour."""
    return station_history.hourly_snapshots(_load_readings(spark, data_dir))


def stream_busy_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and sessionize the busy ones into incidents."""
    return backfill_stream(BusyIncidentStream, spark, data_dir)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return each station's latest known state."""
    return backfill_stream(StationStatusStream, spark, data_dir)


def station_busy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly probability of being full in the held-out final week."""
    return forecasts.busy_forecast(_load_readings(spark, data_dir))


def station_free_slots_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's free slots one hour ahead for every hour of the final week."""
    return forecasts.free_slots_forecast(_load_readings(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily occupancy profile."""
    return cluster_stations(_load_readings(spark, data_dir))
