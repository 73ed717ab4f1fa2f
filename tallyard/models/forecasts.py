"""Station forecasts for the last seven days, trained on all earlier data.

Readings are first aggregated by station and hour. The time range then bounds the rows per station,
regardless of its reading volume, so window functions can safely compute its averages. The task
count scales with the row count, so adding stations does not increase task size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analytics.criticality import COUNT_COLUMNS, reading_count_aggs
from tallyard.analytics.readings import (
    hour_of_reading,
    filter_readings_with_keys,
    filter_valid_readings,
)
from tallyard.analytics.station_history import latest_reading_agg
from tallyard.functions import clock
from tallyard.settings import size_partitions_for_rows, estimate_tasks_for_rows
from tallyard.workspace import materialize_with_metrics

TEST_DAYS = 7

# Hierarchical shrinkage levels, coarse to fine, as (grouping keys, prior weight). The prior weight
# is the pseudo-count of readings given to the previous level's estimate.
BUSY_LEVELS = (
    (("station",), 10),
    (("station", "weekend", "day_hour"), 3),
    (("station", "week_hour"), 60),
)


def _aggregate_station_hours(
    readings: DataFrame, max_rows: int, *aggregates: Column
) -> tuple[DataFrame, int]:
    """Aggregate readings by station and hour, adding calendar features and ``is_test``.

    Also returns a task count sized for the result. ``max_rows`` bounds the number of readings.
    """
    spark = readings.sparkSession
    hour = F.col("hour_number")
    with size_partitions_for_rows(spark, max_rows):
        hourly = readings.groupBy("station", hour_of_reading()).agg(*aggregates)
        hourly, metrics = materialize_with_metrics(
            hourly, last=F.max(hour), n_rows=F.count("*")
        )
    first_test_day = (metrics["last"] or 0) // 24 - TEST_DAYS + 1
    features = {
        "hour_start": clock.from_hour_number(hour),
        "week_hour": clock.hour_of_week(hour),
        "day_hour": F.pmod(hour, 24),
        "weekend": clock.day_number(clock.hour_of_week(hour)) > 5,
        "is_test": hour >= first_test_day * 24,
    }
    return hourly.withColumns(features), estimate_tasks_for_rows(
        spark, metrics["n_rows"]
    )


def _mask_test_period(col_name: str) -> Column:
    """Return the column with test-week values set to null."""
    return F.when(~F.col("is_test"), F.col(col_name))


def busy_forecast(readings: DataFrame) -> DataFrame:
    """Forecast the ``probability`` of a busy reading per station and hour of the test week.

    Uses the station's historical busy rate for that hour of the week, shrunk hierarchically towards
    its weekday or weekend rate for that hour, its overall rate and the network-wide rate. New
    stations fall back to the network-wide rate.
    """
    hourly, n_tasks = _aggregate_station_hours(
        filter_readings_with_keys(readings), readings.count(), *reading_count_aggs()
    )
    train_sums = {
        name: F.sum(F.coalesce(_mask_test_period(name), F.lit(0)))
        for name in COUNT_COLUMNS
    }
    network_rate = hourly.agg(
        F.try_divide(train_sums["busy_rows"], train_sums["total_rows"])
    ).scalar()

    # Each hour of the week occurs once in the test week, so one row holds it and its training sums.
    test_aggs = [
        F.max(F.when(F.col("is_test"), F.col(c))).alias(c)
        for c in ("hour_start", *COUNT_COLUMNS)
    ]
    by_station = hourly.repartition(n_tasks, "station")
    by_week_hour = by_station.groupBy(
        "station", "weekend", "day_hour", "week_hour"
    ).agg(
        *test_aggs, *(expr.alias(f"learnt_{name}") for name, expr in train_sums.items())
    )
    busy = F.sum("learnt_busy_rows")
    total = F.sum("learnt_total_rows")
    estimate = F.coalesce(network_rate, F.lit(0.5))
    for keys, prior_weight in BUSY_LEVELS:
        window = Window.partitionBy(*keys)
        estimate = (busy.over(window) + prior_weight * estimate) / (
            total.over(window) + prior_weight
        )
    forecast = by_week_hour.withColumn("probability", estimate).filter(
        F.isnotnull("hour_start")
    )
    return forecast.select("station", "hour_start", *COUNT_COLUMNS, "probability")


def free_slots_forecast(readings: DataFrame) -> DataFrame:
    """Return ``previous``, ``actual`` and ``predicted`` mean free slots per station and test hour.

    Predictions use only data available at the start of the hour. The hour-over-hour change is
    modelled by linear regression on three features: the seasonal change at that time, the previous
    hour's deviation from its seasonal mean, and the last reading's deviation from its hourly mean.
    """
    actual = F.avg("free_slots").alias("actual")
    hourly, n_tasks = _aggregate_station_hours(
        filter_valid_readings(readings), readings.count(), actual, latest_reading_agg()
    )
    seasonal_mean = F.avg(_mask_test_period("actual")).over(
        Window.partitionBy("station", "weekend", "day_hour")
    )
    station_window = Window.partitionBy("station").orderBy("hour_number")
    previous_row = F.lag(
        F.struct("hour_number", "actual", "usual", "latest.free_slots")
    ).over(station_window)
    previous = F.col("before.actual")
    features = {
        "usual_change": F.col("usual") - F.col("before.usual"),
        "shortfall": F.col("before.usual") - previous,
        "drift": F.col("before.free_slots") - previous,
    }
    samples = (
        hourly.repartition(n_tasks, "station")
        .withColumn("usual", seasonal_mean)
        .withColumn("before", previous_row)
        .filter(F.col("before.hour_number") == F.col("hour_number") - 1)
        .select(
            "station",
            "hour_start",
            "is_test",
            previous.alias("previous"),
            "actual",
            (F.col("actual") - previous).alias("change"),
            *(
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in features.items()
            ),
        )
    )

    moments = [
        F.sum(_mask_test_period(a) * F.col(b))
        for a in features
        for b in (*features, "change")
    ]
    samples, metrics = materialize_with_metrics(samples, moments=F.array(*moments))
    normal_equations = np.array([value or 0.0 for value in metrics["moments"]]).reshape(
        len(features), -1
    )
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0]

    change = sum(F.col(name) * float(weight) for name, weight in zip(features, weights))
    predicted = F.greatest(F.col("previous") + change, F.lit(0.0)).alias("predicted")
    return samples.filter("is_test").select(
        "station", "hour_start", "previous", "actual", predicted
    )
