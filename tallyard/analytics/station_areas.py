"""Station analytics by district and by spatial proximity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.criticality import (
    COUNT_COLUMNS,
    DEFAULT_LIMIT_PERCENT,
    TIMESLOT_COLUMNS,
    criticality_expr,
    is_critical,
    timeslot_counts,
    compute_timeslot_criticality,
)
from tallyard.analytics.readings import (
    hour_of_reading,
    is_busy,
    filter_readings_with_keys,
    with_calendar_columns,
)
from tallyard.analytics.station_history import hourly_snapshots
from tallyard.functions import geo
from tallyard.functions.parsing import slot_count
from tallyard.operators import proximity
from tallyard.operators.pairs import Baskets
from tallyard.workspace import materialize


def get_station_districts(stations: DataFrame) -> DataFrame:
    """Map each ``station`` to its minimum ``district``, omitting stations that have none."""
    station_districts = (
        stations.select("station_id", "district").toDF("station", "district").dropna()
    )
    return station_districts.groupBy("station").agg(F.min("district").alias("district"))


def positions(stations: DataFrame) -> DataFrame:
    """Return ``x``, ``y`` and ``z`` per ``station``, using its minimum valid coordinate pair."""
    valid_stations = stations.filter(
        geo.is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    coordinates = valid_stations.groupBy(F.col("station_id").alias("station")).agg(
        F.min(F.struct("latitude", "longitude")).alias("at")
    )
    return coordinates.withColumns(
        geo.to_cartesian(F.col("at.latitude"), F.col("at.longitude"))
    ).drop("at")


def district_criticality_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up criticality to the ``hour``, ``day``, ``district`` and ``all`` levels.

    Stations without a district are grouped under null. Use ``level`` to distinguish that group
    from the nulls in subtotal rows.
    """
    timeslots = compute_timeslot_criticality(filter_readings_with_keys(readings)).join(
        get_station_districts(stations), "station", "left"
    )
    level = (
        F.when(F.grouping("district") == 1, "all")
        .when(F.grouping("dayofweek") == 1, "district")
        .when(F.grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    group_cols = ("district", "dayofweek", "hour")
    totals = timeslots.rollup(*group_cols).agg(
        level.alias("level"),
        F.count_distinct("station").alias("n_stations"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return totals.select(
        "level", *group_cols, "n_stations", *COUNT_COLUMNS, criticality_expr()
    )


def district_availability(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count reporting stations, full stations and slots per district and hourly snapshot.

    Each station contributes only its latest valid reading, regardless of reporting frequency.
    Stations without a district are grouped under null.
    """
    snapshots = hourly_snapshots(readings).join(
        get_station_districts(stations), "station", "left"
    )
    return snapshots.groupBy("district", "snapshot_ts").agg(
        F.count("*").alias("n_stations"),
        F.count_if(F.col("free_slots") == 0).alias("n_full"),
        *(F.sum(name).alias(name) for name in ("used_slots", "free_slots")),
    )


def top_concurrently_busy_pairs(
    readings: DataFrame, stations: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` station pairs per district that are most often busy in the same hour."""
    busy_hours = (
        filter_readings_with_keys(readings)
        .filter(is_busy())
        .select("station", hour_of_reading())
        .distinct()
    )
    basket_items = busy_hours.join(get_station_districts(stations), "station").select(
        "district", F.col("hour_number").alias("basket"), F.col("station").alias("item")
    )
    pairs = Baskets(basket_items, scope=["district"]).top_pairs(k)
    return pairs.withColumnsRenamed({"item_a": "station_a", "item_b": "station_b"})


def find_nearby_alternatives(
    readings: DataFrame,
    stations: DataFrame,
    radius_m: float = 1_000,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Match each critical time slot to the nearest non-critical station in range, if any."""
    points = _build_timeslot_points(readings, stations)
    critical = is_critical(limit_percent)
    matches = _find_nearest_targets(points, critical, ~critical, radius_m)
    return matches.withColumnRenamed("target", "alternative")


def suggest_rebalancing_moves(
    readings: DataFrame,
    stations: DataFrame,
    radius_m: float = 2_000,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Match each critical time slot to the nearest rebalancing ``destination`` in range, if any.

    In the same time slot, the destination must be non-critical and empty in at least
    ``limit_percent`` of its readings. Only a reported 0 counts as empty: an unparseable value
    indicates a faulty sensor, not a shortage.
    """
    empty_ratio = F.count_if(slot_count(F.col("used_slots")) == 0) / F.count("*")
    points = _build_timeslot_points(readings, stations, empty_ratio.alias("emptiness"))
    critical = is_critical(limit_percent)
    is_destination = ~critical & (F.col("emptiness") >= limit_percent / 100)
    matches = _find_nearest_targets(points, critical, is_destination, radius_m)
    return matches.withColumnRenamed("target", "destination")


def find_hotspots(
    readings: DataFrame,
    stations: DataFrame,
    radius_m: float = 400,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Assign each critical time slot to a ``hotspot``, labelled by its minimum station ID.

    A hotspot is a connected component of stations that are critical in the same time slot, with
    edges between stations at most ``radius_m`` apart.
    """
    points = (
        _build_timeslot_points(readings, stations)
        .filter(is_critical(limit_percent))
        .dropna(subset="x")
    )
    return _points_to_timeslots(
        proximity.cluster_by_distance(points.drop("criticality"), radius_m)
    ).select(
        *TIMESLOT_COLUMNS,
        F.col("label").alias("hotspot"),
        F.col("n_members").alias("n_stations"),
    )


def _build_timeslot_points(
    readings: DataFrame, stations: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build a point per time slot, with the station as ``id`` and the hour of week as ``layer``."""
    timeslots = (
        timeslot_counts(filter_readings_with_keys(readings), *extra_aggs)
        .select("*", criticality_expr())
        .drop(*COUNT_COLUMNS)
    )
    points = timeslots.join(positions(stations), "station", "left")
    return points.withColumnsRenamed({"station": "id", "week_hour": "layer"})


def _points_to_timeslots(points: DataFrame) -> DataFrame:
    return with_calendar_columns(
        points.withColumnsRenamed({"id": "station", "layer": "week_hour"})
    )


def _find_nearest_targets(
    points: DataFrame, is_source: Column, is_target: Column, radius_m: float
) -> DataFrame:
    """Find each source time slot's nearest ``target`` and ``distance_m``, null if unmatched."""
    points = materialize(points.filter(is_source | is_target))
    located_points = points.dropna(subset="x")
    matches = proximity.nearest(
        located_points.filter(is_source), located_points.filter(is_target), radius_m
    )
    return _points_to_timeslots(
        points.filter(is_source).join(matches, ["layer", "id"], "left")
    ).select(
        *TIMESLOT_COLUMNS,
        "criticality",
        "target",
        F.col("distance").alias("distance_m"),
    )
