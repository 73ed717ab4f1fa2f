"""Time series analytics on each station's readings.

Readings with the same station and timestamp are merged into one *state*, so duplicates and arrival
order do not affect the results. A state is valid for at most ``max_gap_seconds``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analytics.criticality import TIMESLOT_COLUMNS
from tallyard.analytics.readings import (
    is_busy,
    filter_readings_with_keys,
    filter_valid_readings,
    week_hour_of_reading,
    with_calendar_columns,
)
from tallyard.functions import clock
from tallyard.operators.skew import HotKeys
from tallyard.operators.timeline import with_adjacent_states

MAX_GAP_SECONDS = 2 * clock.HOUR


def _busy_states(readings: DataFrame) -> DataFrame:
    """Return states with their previous and next state, ``busy`` if any of their readings is."""
    flagged = filter_readings_with_keys(readings).withColumn("busy", is_busy())
    return with_adjacent_states(
        flagged, "station", "busy", HotKeys.of(readings, ["station"])
    )


def time_weighted_criticality(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute the seconds covered by states in each time slot and the fraction that were busy."""
    start = clock.seconds_since_origin(F.col("ts"))
    states = _busy_states(readings.withColumn("ts", clock.from_second_number(start)))
    end = F.least(clock.seconds_since_origin(F.col("next.ts")), start + max_gap_seconds)
    intervals = states.select("station", "busy", start.alias("start"), end.alias("end"))

    first_hour = clock.floor_divide(F.col("start"), clock.HOUR)
    last_hour = clock.floor_divide(F.col("end") - 1, clock.HOUR)
    hour = F.col("hour_number")
    overlap = F.least("end", (hour + 1) * clock.HOUR) - F.greatest(
        "start", hour * clock.HOUR
    )
    timeslots = (
        intervals.withColumn(
            "hour_number", F.explode(F.sequence(first_hour, last_hour))
        )
        .groupBy("station", clock.hour_of_week(hour).alias("week_hour"))
        .agg(
            F.sum(overlap).alias("covered_seconds"),
            F.sum(F.when(F.col("busy"), overlap).otherwise(0)).alias("busy_seconds"),
        )
    )
    busy_ratio = (F.col("busy_seconds") / F.col("covered_seconds")).alias("criticality")
    return with_calendar_columns(timeslots).select(
        *TIMESLOT_COLUMNS, "covered_seconds", "busy_seconds", busy_ratio
    )


def find_full_episodes(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize consecutive busy states into episodes.

    ``freed_ts`` is set if a non-busy state follows within ``max_gap_seconds``.

    Runs are pre-aggregated within each time slice of a station's history. Only segments that cross
    a slice boundary, at most two per slice, are then merged per station.
    """
    ts = F.col("ts")
    max_gap = clock.seconds(max_gap_seconds)
    previous_within_gap = ts - F.col("previous.ts") <= max_gap
    next_within_gap = F.col("next.ts") - ts <= max_gap
    busy_states = _busy_states(readings).filter("busy")
    flagged = busy_states.select(
        "station",
        "slice",
        "ts",
        (~F.coalesce(F.col("previous.busy") & previous_within_gap, F.lit(False))).alias(
            "opens"
        ),
        (~F.coalesce(F.col("next.busy") & next_within_gap, F.lit(False))).alias(
            "closes"
        ),
        F.when(~F.col("next.busy") & next_within_gap, F.col("next.ts")).alias(
            "freed_ts"
        ),
    )

    run_id = F.count_if("opens").over(
        Window.partitionBy("station", "slice").orderBy("ts")
    )
    segments = (
        flagged.withColumn("run", run_id)
        .groupBy("station", "slice", "run")
        .agg(
            F.min("ts").alias("from_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_states"),
            *(F.max(name).alias(name) for name in ("opens", "closes", "freed_ts")),
        )
    )

    slice_if_complete = F.when(F.col("opens") & F.col("closes"), F.col("slice"))
    merge_window = Window.partitionBy("station", slice_if_complete).orderBy("from_ts")
    return (
        segments.withColumn(
            "start_ts",
            F.max(F.when(F.col("opens"), F.col("from_ts"))).over(merge_window),
        )
        .groupBy("station", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("n_states").alias("n_states"),
            F.max("freed_ts").alias("freed_ts"),
        )
    )


def waiting_times(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Summarise how many minutes each station stays full, using episodes with an observed end.

    ``expected_wait_minutes`` is the mean wait for someone arriving at a full station. It weights
    long episodes more heavily than ``mean_minutes`` does, because more people arrive during them.
    """
    duration_seconds = clock.seconds_since_origin(
        F.col("freed_ts")
    ) - clock.seconds_since_origin(F.col("start_ts"))
    completed_episodes = find_full_episodes(readings, max_gap_seconds).dropna(
        subset="freed_ts"
    )
    minutes = F.col("minutes")
    return (
        completed_episodes.withColumn("minutes", duration_seconds / clock.MINUTE)
        .groupBy("station")
        .agg(
            F.count("*").alias("n_episodes"),
            F.avg(minutes).alias("mean_minutes"),
            F.max(minutes).alias("longest_minutes"),
            F.try_divide(F.sum(minutes**2), 2 * F.sum(minutes)).alias(
                "expected_wait_minutes"
            ),
        )
    )


def find_reporting_gaps(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find reporting gaps longer than ``max_gap_seconds``.

    A gap that is still open at the dataset's latest reading has a null ``gap_end``.

    No such gap fits inside a time bucket of ``max_gap_seconds``, so only each bucket's first and
    last readings are sorted, regardless of how many a station sends.
    """
    reading_times = filter_readings_with_keys(readings).select(
        "station", clock.seconds_since_origin(F.col("ts")).alias("second")
    )
    buckets = reading_times.groupBy(
        "station", clock.floor_divide(F.col("second"), max_gap_seconds)
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    next_reading_time = F.lead("first").over(
        Window.partitionBy("station").orderBy("first")
    )
    latest_reading_time = reading_times.agg(F.max("second")).scalar()
    gaps = buckets.withColumn("resumed", next_reading_time).select(
        "station",
        clock.from_second_number(F.col("last")).alias("gap_start"),
        clock.from_second_number(F.col("resumed")).alias("gap_end"),
        (F.coalesce("resumed", latest_reading_time) - F.col("last")).alias(
            "gap_seconds"
        ),
    )
    return gaps.filter(F.col("gap_seconds") > max_gap_seconds)


def timeslot_flows(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sum increases (``arrivals``) and decreases (``departures``) in used slots per time slot."""
    hot_stations = HotKeys.of(readings, ["station"])
    states = with_adjacent_states(
        filter_valid_readings(readings), "station", "used_slots", hot_stations
    )
    transitions = states.filter(
        F.col("ts") - F.col("previous.ts") <= clock.seconds(max_gap_seconds)
    )
    delta = F.col("used_slots") - F.col("previous.used_slots")
    flows = transitions.groupBy("station", week_hour_of_reading()).agg(
        F.count("*").alias("n_steps"),
        F.sum(F.greatest(delta, F.lit(0))).alias("arrivals"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("departures"),
    )
    return with_calendar_columns(flows).select(
        *TIMESLOT_COLUMNS, "n_steps", "arrivals", "departures"
    )


def latest_reading_agg() -> Column:
    """Aggregate valid readings to the ``latest`` one, breaking ties by fewest free slots."""
    fullness = (-F.col("free_slots")).alias("fullness")
    return F.max(F.struct("ts", fullness, "used_slots", "free_slots")).alias("latest")


def hourly_snapshots(readings: DataFrame, valid_hours: int = 2) -> DataFrame:
    """Return each station's latest valid reading as of each hour, if under ``valid_hours`` old.

    Readings are first reduced to the latest one per hour boundary, which limits each station to
    one row per hour. That reading is then forward-filled until it expires or is superseded.
    """
    ts, first_hour = F.col("ts"), F.col("first_hour")
    hour = clock.hour_number(ts)
    ceil_hour = hour + (ts > clock.from_hour_number(hour)).cast("int")
    hourly_groups = filter_valid_readings(readings).groupBy(
        "station", ceil_hour.alias("first_hour")
    )
    next_reading_hour = F.lead(first_hour).over(
        Window.partitionBy("station").orderBy(first_hour)
    )
    return (
        hourly_groups.agg(latest_reading_agg())
        .withColumn(
            "last_hour", F.least(next_reading_hour, first_hour + valid_hours) - 1
        )
        .withColumn("hour", F.explode(F.sequence(first_hour, "last_hour")))
        .select(
            "station",
            clock.from_hour_number(F.col("hour")).alias("snapshot_ts"),
            F.col("latest.ts").alias("reading_ts"),
            "latest.used_slots",
            "latest.free_slots",
        )
    )
