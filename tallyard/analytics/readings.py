"""Parsing, occupancy metrics and data quality checks for docking station readings.

``readings`` has ``station``, ``ts``, and the raw string columns ``used_slots`` and ``free_slots``.
``stations`` is manually maintained metadata with no primary key, so ``station_id`` may repeat.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import clock
from tallyard.functions.evaluation import expand_struct_once
from tallyard.functions.parsing import slot_count


def is_busy() -> Column:
    """Check whether a reading has no free slots. Null or unparseable values count as 0."""
    return F.coalesce(slot_count(F.col("free_slots")), F.lit(0)) == 0


def is_empty() -> Column:
    """Check whether a reading has no used slots. Null or unparseable values count as 0."""
    return F.coalesce(slot_count(F.col("used_slots")), F.lit(0)) == 0


def hour_of_reading() -> Column:
    return clock.hour_number(F.col("ts")).alias("hour_number")


def week_hour_of_reading() -> Column:
    return clock.hour_of_week(clock.hour_number(F.col("ts"))).alias("week_hour")


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Derive ``dayofweek``, ``number_dayofweek`` and ``hour`` from ``week_hour``.

    Jobs group by the compact ``week_hour`` integer and call this after aggregating.
    """
    week_hour = F.col("week_hour")
    return df.withColumns(
        {
            "dayofweek": clock.day_name(week_hour),
            "number_dayofweek": clock.day_number(week_hour),
            "hour": clock.hour_string(week_hour),
        }
    )


def filter_readings_with_keys(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null station and timestamp."""
    return readings.filter(F.col("station").isNotNull() & F.col("ts").isNotNull())


def with_slot_counts(readings: DataFrame) -> DataFrame:
    """Parse both slot columns as integers. Unparseable values become null."""
    slot_cols = ("used_slots", "free_slots")
    counts = F.struct(*(slot_count(F.col(name)).alias(name) for name in slot_cols))
    other_cols = [name for name in readings.columns if name not in slot_cols]
    return readings.select(*other_cols, expand_struct_once(counts))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with non-null keys and non-negative integer slot counts, not both 0 (offline)."""
    used = F.col("used_slots")
    free = F.col("free_slots")
    is_valid = (used >= 0) & (free >= 0) & ((used > 0) | (free > 0))
    return with_slot_counts(filter_readings_with_keys(readings)).filter(is_valid)


def fill() -> Column:
    """Return the occupancy rate (used slots over total slots) of a valid reading."""
    return F.col("used_slots") / (
        F.col("used_slots").cast("bigint") + F.col("free_slots")
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return all readings with slot counts (0 if invalid), validity flags, weekday and hour."""
    parsed = with_calendar_columns(
        with_slot_counts(readings).select("*", week_hour_of_reading())
    )
    return parsed.select(
        "station",
        "ts",
        F.coalesce("used_slots", F.lit(0)).alias("used_slots"),
        F.coalesce("free_slots", F.lit(0)).alias("free_slots"),
        parsed["used_slots"].isNotNull().alias("used_valid"),
        parsed["free_slots"].isNotNull().alias("free_valid"),
        "dayofweek",
        "number_dayofweek",
        "hour",
    )


def feed_quality(readings: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late-arriving readings per station, including null stations."""
    used = F.col("used_slots")
    free = F.col("free_slots")
    ts = F.col("ts")
    return (
        with_slot_counts(readings)
        .groupBy("station")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(free.isNull()).alias("invalid_free"),
            F.count_if(used.isNull()).alias("invalid_used"),
            F.count_if((used < 0) | (free < 0)).alias("negative_rows"),
            F.count_if((used == 0) & (free == 0)).alias("both_zero_rows"),
            F.count_if(ts.isNull()).alias("no_time_rows"),
            (F.count(ts) - F.count_distinct(ts)).alias("repeated_rows"),
            F.count_if(F.col("load_date") > ts.cast("date")).alias("late_rows"),
        )
    )


def audit_station_list(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Reconcile station ids across both tables, assigning each the first matching ``status``.

    ``unlisted`` stations have null metadata in reports. ``conflicting`` and ``repeated`` metadata
    rows fan out report rows. ``silent`` stations have no readings. All others are ``ok``.
    """
    reading_counts = readings.groupBy("station").agg(F.count("*").alias("n_readings"))
    variants = stations.groupBy(*stations.columns).agg(F.count("*").alias("n_copies"))
    metadata_counts = variants.groupBy(F.col("station_id").alias("station")).agg(
        F.sum("n_copies").alias("n_listings"), F.count("*").alias("n_variants")
    )
    status = (
        F.when(F.col("n_listings") == 0, "unlisted")
        .when(F.col("n_variants") > 1, "conflicting")
        .when(F.col("n_listings") > 1, "repeated")
        .when(F.col("n_readings") == 0, "silent")
        .otherwise("ok")
    )
    joined = (
        reading_counts.join(metadata_counts, "station", "full")
        .dropna(subset="station")
        .fillna(0)
    )
    return joined.select("station", "n_readings", "n_listings", status.alias("status"))


def occupancy_quantiles(readings: DataFrame, sketch_size: int = 2_000) -> DataFrame:
    """Estimate p10, p50 and p90 occupancy per station, plus an overall row with a null station.

    Uses KLL sketches, with a rank error of about ``3 / sketch_size``. The overall sketch is merged
    from the per-station sketches, so individual readings are never shuffled.
    """
    station_sketches = (
        filter_valid_readings(readings)
        .select("station", fill().alias("fill"))
        .groupBy("station")
        .agg(F.kll_sketch_agg_double("fill", sketch_size).alias("sketch"))
    )
    overall_sketch = station_sketches.groupBy(F.lit(None).alias("station")).agg(
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    percentiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (10, 50, 90)
    ]
    n_readings = F.kll_sketch_get_n_double("sketch").alias("n_readings")
    return station_sketches.unionByName(overall_sketch).select(
        "station", n_readings, *percentiles
    )
