"""Incrementally maintained aggregates of station readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analytics.criticality import (
    COUNT_COLUMNS,
    DEFAULT_LIMIT_PERCENT,
    TIMESLOT_COLUMNS,
    criticality_expr,
    is_critical,
    with_criticality,
    reading_count_aggs,
    timeslot_counts,
)
from tallyard.analytics.readings import is_busy, filter_readings_with_keys
from tallyard.functions import clock
from tallyard.incremental.base import IncrementalTable
from tallyard.sinks.layers import add_counts, read_counts
from tallyard.sinks.merges import Changes
from tallyard.sinks.store import Transaction
from tallyard.workspace import materialize_with_metrics


class TimeslotCounts(IncrementalTable):
    """Reading counts per time slot."""

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        add_counts(transaction, "counts", timeslot_counts(batch_df), COUNT_COLUMNS)

    def read(self, limit_percent: float = DEFAULT_LIMIT_PERCENT) -> DataFrame:
        """Return the slots that ``entered``, ``left`` or ``stayed`` on the critical list in the
        latest batch. ``criticality_before`` is null for a new slot."""
        slots = with_criticality(
            read_counts(self.store.snapshot(), "counts", COUNT_COLUMNS)
        ).withColumn(
            "criticality_before", F.try_divide("busy_rows_before", "total_rows_before")
        )
        critical_now = is_critical(limit_percent)
        critical_before = is_critical(limit_percent, "criticality_before")
        change = (
            F.when(critical_now & critical_before, "stayed")
            .when(critical_now, "entered")
            .otherwise("left")
        )
        return slots.filter(critical_now | critical_before).select(
            *TIMESLOT_COLUMNS,
            "total_rows",
            "criticality_before",
            "criticality",
            change.alias("change"),
        )


class DailyOccupancy(IncrementalTable):
    """Counts per station and ``reading_date``. A batch rewrites only the dates it contains."""

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        grouped = filter_readings_with_keys(batch_df).groupBy(
            "station", F.col("ts").cast("date").alias("reading_date")
        )
        incoming = grouped.agg(
            *reading_count_aggs(), F.max("load_date").alias("last_load_date")
        )
        changes = Changes.by_column(incoming, "reading_date")
        combined = changes.stored(transaction, "days").unionByName(changes.rows)
        merged = combined.groupBy("station", "reading_date").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.max("last_load_date").alias("last_load_date"),
        )
        changes.replace(transaction, "days", merged)

    def read(self) -> DataFrame:
        daily_counts = self.store.snapshot().read("days")
        return daily_counts.select(
            "station",
            "reading_date",
            *COUNT_COLUMNS,
            criticality_expr(),
            "last_load_date",
        )


class BusyIncidents(IncrementalTable):
    """Each station's busy readings, sessionized into incidents split by gaps of over an hour.

    A late-arriving reading may extend an incident or merge two. The table is partitioned by the
    week in which an incident ends, and partitions for weeks that ended well before a batch's
    earliest reading are neither read nor rewritten.
    """

    MAX_PAUSE = clock.HOUR
    COLUMNS = ("station", "start_ts", "end_ts", "busy_rows")

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        # Readings in the same tumbling window of length MAX_PAUSE always belong to one incident.
        period = clock.floor_divide(
            clock.seconds_since_origin(F.col("ts")), self.MAX_PAUSE
        )
        grouped = (
            filter_readings_with_keys(batch_df)
            .filter(is_busy())
            .groupBy("station", period.alias("period"))
        )
        intervals = grouped.agg(F.min("ts"), F.max("ts"), F.count("*")).drop("period")
        earliest_affected = clock.weeks_since_origin(
            F.col("start_ts") - clock.seconds(self.MAX_PAUSE)
        )
        intervals, metrics = materialize_with_metrics(
            intervals.toDF(*self.COLUMNS), week=F.min(earliest_affected)
        )

        def is_affected(week: str) -> bool:
            return metrics["week"] is not None and int(week) >= metrics["week"]

        if transaction.has_table("incidents"):
            intervals = intervals.union(
                transaction.read("incidents", is_affected).select(*self.COLUMNS)
            )
        incidents = self._bundle(intervals).withColumn(
            "end_week", clock.weeks_since_origin(F.col("end_ts"))
        )
        transaction.rewrite("incidents", incidents, "end_week", is_affected)

    def read(self) -> DataFrame:
        return self.store.snapshot().read("incidents").select(*self.COLUMNS)

    def _bundle(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most ``MAX_PAUSE`` apart.

        A station has at most two input intervals per hour.
        """
        station_window = Window.partitionBy("station").orderBy("start_ts")
        prev_max_end = F.max("end_ts").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_incident = F.col("start_ts") - prev_max_end > clock.seconds(
            self.MAX_PAUSE
        )
        return (
            intervals.withColumn("after_pause", starts_incident)
            .withColumn("incident", F.count_if("after_pause").over(station_window))
            .groupBy("station", "incident")
            .agg(F.min("start_ts"), F.max("end_ts"), F.sum("busy_rows"))
            .drop("incident")
            .toDF(*self.COLUMNS)
        )
