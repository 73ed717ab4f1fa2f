"""Streaming jobs for station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analytics import criticality
from tallyard.analytics.criticality import (
    COUNT_COLUMNS,
    DEFAULT_LIMIT_PERCENT,
    TIMESLOT_KEY,
)
from tallyard.analytics.readings import filter_readings_with_keys, filter_valid_readings
from tallyard.analytics.station_history import latest_reading_agg
from tallyard.incremental.stations import BusyIncidents
from tallyard.sinks.layers import append
from tallyard.sinks.merges import Changes, upsert
from tallyard.sinks.store import Transaction
from tallyard.streaming.base import TableStreamJob


class CriticalityReportStream(TableStreamJob):
    """Maintains the criticality report, removing timeslots that fall below the threshold.

    The table is partitioned by weekday, so a batch rewrites only the weekdays it has readings for.
    """

    source_table = "station_readings"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stations: DataFrame,
        limit_percent: float = DEFAULT_LIMIT_PERCENT,
    ):
        super().__init__(spark, path)
        self.stations = stations
        self.limit_percent = limit_percent

    def updates(self, source: DataFrame) -> DataFrame:
        return criticality.compute_timeslot_criticality(source)

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        enriched_df = criticality.join_station_metadata(batch_df, self.stations)
        updates_df = enriched_df.withColumn(
            "_weekday", F.coalesce("dayofweek", F.lit("unknown"))
        )
        changes = Changes.by_column(updates_df, "_weekday")
        is_critical = criticality.is_critical(self.limit_percent)
        upsert(transaction, "report", changes, TIMESLOT_KEY, keep=is_critical)

    def read(self) -> DataFrame:
        return criticality.select_report_columns(
            self.store.snapshot().read("report").drop("_weekday")
        )


class SlidingCriticalityStream(TableStreamJob):
    """Maintains the sliding windows of ``hours`` hours in which a station was critical.

    A window starts every hour on the hour, and late readings can update or delete its row. The
    table is partitioned by day, so a batch rewrites only the days it affects.
    """

    source_table = "station_readings"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours: int = 3,
        limit_percent: float = DEFAULT_LIMIT_PERCENT,
    ):
        super().__init__(spark, path)
        self.hours = hours
        self.limit_percent = limit_percent

    def updates(self, source: DataFrame) -> DataFrame:
        window = F.window("ts", f"{self.hours} hours", "1 hour")
        counts = (
            filter_readings_with_keys(source)
            .groupBy("station", window)
            .agg(*criticality.reading_count_aggs())
        )
        window_start = F.col("window.start").alias("period_start")
        return counts.select(
            "station", window_start, *COUNT_COLUMNS, criticality.criticality_expr()
        )

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        updates_df = batch_df.withColumn("day", F.col("period_start").cast("date"))
        changes = Changes.by_column(updates_df, "day")
        is_critical = criticality.is_critical(self.limit_percent)
        upsert(
            transaction,
            "periods",
            changes,
            ["station", "period_start"],
            keep=is_critical,
        )

    def read(self) -> DataFrame:
        return self.store.snapshot().read("periods").drop("day")


class BusyIncidentStream(TableStreamJob, BusyIncidents):
    """Maintains busy incidents, applying each micro-batch as a delivery.

    A session window is unsuitable: without a watermark it must emit all sessions on every trigger.
    """

    source_table = "station_readings"


class StationStatusStream(TableStreamJob):
    """Maintains each station's latest valid reading by event time, regardless of arrival order."""

    source_table = "station_readings"

    def updates(self, source: DataFrame) -> DataFrame:
        return _to_station_status(filter_valid_readings(source))

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        append(transaction, "status", batch_df.hint("rebalance"), _to_station_status)

    def read(self) -> DataFrame:
        return _to_station_status(self.store.snapshot().read("status"))


def _to_station_status(readings: DataFrame) -> DataFrame:
    latest_df = readings.groupBy("station").agg(latest_reading_agg())
    status_df = latest_df.select(
        "station", "latest.ts", "latest.used_slots", "latest.free_slots"
    )
    return status_df.withColumn("is_full", F.col("free_slots") == 0)
