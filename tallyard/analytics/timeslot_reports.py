"""Additional time slot reports: profiles, threshold sweeps, trends and confidence intervals."""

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
    report_sort_order,
    timeslot_counts,
    compute_timeslot_criticality,
)
from tallyard.analytics.readings import (
    is_empty,
    filter_readings_with_keys,
    week_hour_of_reading,
)
from tallyard.functions.clock import HOURS_PER_WEEK
from tallyard.functions.parsing import slot_count
from tallyard.functions.shares import hash_draw, wilson_interval


def timeslot_profile(readings: DataFrame) -> DataFrame:
    """Return each time slot's counts and ``emptiness`` (fraction of readings with 0 used slots)."""
    return compute_timeslot_criticality(
        readings, F.count(F.when(is_empty(), 1)).alias("empty_rows")
    ).select(
        "station",
        "dayofweek",
        "number_dayofweek",
        "hour",
        "total_rows",
        F.col("busy_rows").alias("busy_hours"),
        "criticality",
        "empty_rows",
        (F.col("empty_rows") / F.col("total_rows")).alias("emptiness"),
    )


def sweep_criticality_thresholds(readings: DataFrame) -> DataFrame:
    """Count qualifying time slots, stations and busy readings at thresholds of 0 to 100 percent.

    Each time slot and station is counted once, at the highest threshold it meets. A cumulative sum
    over the 101 thresholds, in descending order, then gives the totals.
    """
    max_threshold = F.expr("100 * busy_rows DIV total_rows").cast("int")
    rank = F.row_number().over(
        Window.partitionBy("station").orderBy(max_threshold.desc())
    )
    timeslots = timeslot_counts(filter_readings_with_keys(readings)).select(
        max_threshold.alias("limit_percent"),
        F.lit(1).alias("n_timeslots"),
        (rank == 1).cast("int").alias("n_stations"),
        "busy_rows",
    )
    all_thresholds = readings.sparkSession.range(101, numPartitions=1).select(
        F.col("id").cast("int").alias("limit_percent")
    )
    measures = ("n_timeslots", "n_stations", "busy_rows")
    cumulative_window = Window.orderBy(F.desc("limit_percent"))
    return (
        timeslots.unionByName(all_thresholds, allowMissingColumns=True)
        .fillna(0)
        .groupBy("limit_percent")
        .agg(
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in measures
            )
        )
    )


def worst_timeslots(
    readings: DataFrame, limit_percent: float = DEFAULT_LIMIT_PERCENT
) -> DataFrame:
    """Return each station's first critical time slot in report order and how many it has."""
    rank_window = Window.partitionBy("station").orderBy(*report_sort_order())
    station_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        compute_timeslot_criticality(filter_readings_with_keys(readings))
        .filter(is_critical(limit_percent))
        .withColumn("n_critical", F.count("*").over(station_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(*TIMESLOT_COLUMNS, "criticality", "n_critical")
    )


def find_critical_periods(
    readings: DataFrame, limit_percent: float = DEFAULT_LIMIT_PERCENT
) -> DataFrame:
    """Find each station's runs of consecutive critical hours, with start hour and ``n_hours``.

    A period may wrap from Sunday to Monday. One that covers the whole week starts on Monday.
    """
    station_window = Window.partitionBy("station")
    # Gaps and islands: hours in the same run have the same number of preceding non-critical hours.
    # A run that ends the week follows all of them, so the modulo merges it with one that starts it.
    noncritical_before = (
        F.col("week_hour")
        + 1
        - F.row_number().over(station_window.orderBy("week_hour"))
    )
    noncritical_hours = F.greatest(
        HOURS_PER_WEEK - F.count("*").over(station_window), F.lit(1)
    )
    periods = (
        compute_timeslot_criticality(filter_readings_with_keys(readings))
        .filter(is_critical(limit_percent))
        .withColumns(
            {
                "calm_before": noncritical_before,
                "run": noncritical_before % noncritical_hours,
            }
        )
        .groupBy("station", "run")
        .agg(
            F.min_by("week_hour", F.struct(-F.col("calm_before"), "week_hour")).alias(
                "week_hour"
            ),
            F.count("*").alias("n_hours"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )
    return with_criticality(periods).select(
        *TIMESLOT_COLUMNS, "n_hours", *COUNT_COLUMNS, "criticality"
    )


def recheck_with_valid_values(
    readings: DataFrame, limit_percent: float = DEFAULT_LIMIT_PERCENT
) -> DataFrame:
    """Return critical time slots, marked ``confirmed`` if still critical without invalid values."""
    invalid_count = F.count("*") - F.count(slot_count(F.col("free_slots")))
    valid_criticality = F.expr(
        "try_divide(busy_rows - invalid_rows, total_rows - invalid_rows)"
    )
    confirmed = F.coalesce(
        is_critical(limit_percent, "valid_criticality"), F.lit(False)
    )
    return (
        compute_timeslot_criticality(
            filter_readings_with_keys(readings), invalid_count.alias("invalid_rows")
        )
        .filter(is_critical(limit_percent))
        .select(
            *TIMESLOT_COLUMNS,
            "criticality",
            "invalid_rows",
            valid_criticality.alias("valid_criticality"),
        )
        .withColumn("confirmed", confirmed)
    )


def confidence_bounds(
    readings: DataFrame, limit_percent: float = DEFAULT_LIMIT_PERCENT
) -> DataFrame:
    """Return critical time slots with a 95 percent confidence interval from ``low`` to ``high``.

    A time slot is ``certain`` if ``low`` also meets the threshold; one busy reading in four is not
    enough. Readings are assumed to be independent, so the interval tends to be too narrow.
    """
    low, high = wilson_interval(F.col("busy_rows"), F.col("total_rows"))
    return (
        compute_timeslot_criticality(filter_readings_with_keys(readings))
        .filter(is_critical(limit_percent))
        .select(
            *TIMESLOT_COLUMNS,
            "total_rows",
            "criticality",
            low.alias("low"),
            high.alias("high"),
        )
        .withColumn("certain", is_critical(limit_percent, "low"))
    )


def weekly_change(readings: DataFrame) -> DataFrame:
    """Compare each station's criticality per calendar week with the immediately preceding week."""
    day = F.col("ts").cast("date")
    week_start = F.date_sub(day, F.weekday(day)).alias("week_start")
    weekly_counts = (
        filter_readings_with_keys(readings)
        .groupBy("station", week_start)
        .agg(*reading_count_aggs())
    )
    station_window = Window.partitionBy("station").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(station_window) == F.date_sub(
        "week_start", 7
    )
    return (
        weekly_counts.select("station", "week_start", "total_rows", criticality_expr())
        .withColumn(
            "previous_criticality",
            F.when(is_consecutive, F.lag("criticality").over(station_window)),
        )
        .withColumn("worse", F.col("criticality") > F.col("previous_criticality"))
    )


def estimate_criticality_from_sample(
    stored_readings: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate network-wide criticality per weekday and hour from a ``fraction`` of the readings.

    The readings must come directly from Parquet files. Sampling hashes each row's position in its
    file, so duplicates are sampled independently and the sample does not depend on input splits.
    """
    sample_value = hash_draw(
        F.lit(seed), "_metadata.file_name", "_metadata.row_index", "station", "ts"
    )
    sample = filter_readings_with_keys(stored_readings.filter(sample_value <= fraction))
    return with_criticality(
        sample.groupBy(week_hour_of_reading()).agg(*reading_count_aggs())
    ).select(
        "dayofweek",
        "hour",
        F.col("total_rows").alias("sampled_rows"),
        F.col("busy_rows").alias("sampled_busy"),
        F.col("criticality").alias("criticality_estimate"),
    )
