"""Station criticality: how often docking stations are full.

A *time slot* is a (station, weekday, hour) combination. Its *criticality* is the fraction of its
readings that are busy, and it is *critical* if that fraction meets a threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.readings import (
    is_busy,
    week_hour_of_reading,
    with_calendar_columns,
)
from tallyard.functions.parsing import slot_count
from tallyard.operators.skew import HotKeys, compact_duplicates, expand_duplicates

DEFAULT_LIMIT_PERCENT = 15
TIMESLOT_KEY = ("station", "week_hour")
TIMESLOT_COLUMNS = ("station", "dayofweek", "hour")
COUNT_COLUMNS = ("total_rows", "busy_rows")


def reading_count_aggs() -> list[Column]:
    """Return the ``total_rows`` and ``busy_rows`` aggregates. Duplicate readings are included."""
    return [
        F.count("*").alias("total_rows"),
        F.count(F.when(is_busy(), 1)).alias("busy_rows"),
    ]


def criticality_expr() -> Column:
    return (F.col("busy_rows") / F.col("total_rows")).alias("criticality")


def is_critical(
    limit_percent: float = DEFAULT_LIMIT_PERCENT, ratio_col: str = "criticality"
) -> Column:
    return F.col(ratio_col) >= limit_percent / 100


def timeslot_counts(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute reading counts and ``extra_aggs`` per time slot. Null keys form their own groups."""
    return readings.groupBy("station", week_hour_of_reading()).agg(
        *reading_count_aggs(), *extra_aggs
    )


def with_criticality(counts: DataFrame) -> DataFrame:
    """Add ``criticality`` and the calendar columns to time slot counts."""
    return with_calendar_columns(counts).select("*", criticality_expr())


def compute_timeslot_criticality(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    return with_criticality(timeslot_counts(readings, *extra_aggs))


def report_sort_order() -> list[Column]:
    """Return the sort keys: criticality descending, station, weekday from Monday, hour string."""
    return [
        F.desc("criticality"),
        F.asc("station"),
        F.asc("number_dayofweek"),
        F.asc("hour"),
    ]


def join_station_metadata(timeslots: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join time slots to station metadata, adding every column except the id and name.

    Returns one row per match; an unmatched time slot appears once, with nulls. A station has few
    time slots but can have any number of metadata rows, so hot keys are salted on the metadata side.
    """
    join_key = F.col("station_id").cast(timeslots.schema["station"].dataType)
    metadata = stations.withColumn("station", join_key).drop(
        "station_id", "station_name"
    )
    metadata = metadata.dropna(subset="station")
    hot_keys = HotKeys.of(metadata, ["station"])
    if not hot_keys:
        return timeslots.join(metadata, "station", "left")
    salted = hot_keys.scatter(compact_duplicates(metadata), ["station"])
    joined = hot_keys.replicate(timeslots, ["station"]).join(
        salted, ["station", "_salt"], "left"
    )
    is_matched = F.col("_n_copies").isNotNull()
    return expand_duplicates(
        joined.filter(is_matched | ~hot_keys.holds(["station"]))
    ).drop("_salt")


def select_report_columns(df: DataFrame) -> DataFrame:
    """Drop intermediate columns, keeping the time slot, criticality and station metadata."""
    return df.drop("week_hour", "number_dayofweek", *COUNT_COLUMNS)


def criticality_report(
    readings: DataFrame,
    stations: DataFrame,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Return critical time slots with station metadata, ordered by descending criticality.

    Readings with a null or unparseable ``free_slots`` count as busy, or are excluded if
    ``skip_unreadable`` is set.
    """
    if skip_unreadable:
        readings = readings.filter(slot_count(F.col("free_slots")).isNotNull())
    critical = compute_timeslot_criticality(readings).filter(is_critical(limit_percent))
    return select_report_columns(
        join_station_metadata(critical, stations).orderBy(*report_sort_order())
    )


def register_timeslot_view(
    readings: DataFrame, stations: DataFrame, view_name: str
) -> None:
    """Register a temporary view of all time slots, critical or not, with station metadata."""
    select_report_columns(
        join_station_metadata(compute_timeslot_criticality(readings), stations)
    ).createOrReplaceTempView(view_name)
