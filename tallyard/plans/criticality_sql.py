"""DuckDB reference SQL for the station criticality queries."""

from tallyard.plans.shared_sql import (
    CRITICALITY_AGGREGATES,
    READING_CTES,
    REGISTER_RECORDS,
    STATION_RECORDS,
    parse_timestamp_sql,
    parse_slot_count_sql,
    parse_integer_sql,
)
from tallyard.plans.stations_sql import STATION_HOURLY_SNAPSHOTS

_TIMESLOT_CTES = f"""{READING_CTES},
all_slots AS (
    SELECT station, dayofweek, number_dayofweek, hour, {CRITICALITY_AGGREGATES},
           count(*) FILTER (coalesce(used, 0) = 0) AS empty_rows,
           count(*) FILTER (free IS NULL) AS invalid_rows,
           count(*) FILTER (free = 0) / nullif(count(free), 0) AS valid_criticality
    FROM readings GROUP BY ALL),
slots AS (SELECT * FROM all_slots WHERE station IS NOT NULL AND hour IS NOT NULL),
districts AS (SELECT station_id AS station, min(district) AS district FROM stations GROUP BY ALL)"""

_DISTANCE_CTES = """
positions AS (
    SELECT station_id AS station, radians(latitude) AS north, radians(longitude) AS east
    FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1),
distances AS (
    SELECT a.station, b.station AS other, 2 * 6371000 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) AS metres
    FROM positions a JOIN positions b ON a.station <> b.station)"""

STATION_CRITICALITY_JOB = f"""WITH
readings AS (
    SELECT {parse_integer_sql("f[1]")} AS station, coalesce({parse_slot_count_sql("f[3]")}, 0) = 0 AS busy,
           {parse_timestamp_sql("f[4]")} AS ts
    FROM {REGISTER_RECORDS}),
slots AS (
    SELECT station, strftime(ts, '%a') AS dayofweek, hour(ts)::VARCHAR AS hour, {CRITICALITY_AGGREGATES}
    FROM readings GROUP BY ALL),
listings AS (
    SELECT {parse_integer_sql("f[1]")} AS id, nullif(f[3], '') AS longitude,
           nullif(f[4], '') AS latitude, nullif(f[5], '') AS district
    FROM {STATION_RECORDS})
SELECT station, dayofweek, hour, criticality, longitude, latitude, district
FROM slots LEFT JOIN listings ON station = id WHERE 100 * busy_rows >= 15 * total_rows"""

CRITICALITY_REPORT = f"""WITH {_TIMESLOT_CTES}
SELECT station, dayofweek, hour, criticality, longitude, latitude, district
FROM all_slots LEFT JOIN stations ON station = station_id
WHERE 100 * busy_rows >= 15 * total_rows"""

CRITICALITY_REPORT_SQL = CRITICALITY_REPORT

STREAM_CRITICALITY_REPORT = CRITICALITY_REPORT

STATION_TIMESLOT_PROFILE = f"""WITH {_TIMESLOT_CTES}
SELECT station, dayofweek, number_dayofweek, hour, total_rows, busy_rows AS busy_hours,
       criticality, empty_rows, empty_rows / total_rows AS emptiness
FROM all_slots"""

CRITICALITY_LIMIT_SWEEP = f"""WITH {_TIMESLOT_CTES}
SELECT percent::INT AS limit_percent, count(station) AS n_timeslots,
       count(DISTINCT station) AS n_stations, coalesce(sum(busy_rows), 0)::BIGINT AS busy_rows
FROM range(101) AS t(percent) LEFT JOIN slots ON 100 * busy_rows >= percent * total_rows
GROUP BY percent"""

STATION_WORST_TIMESLOT = f"""WITH {_TIMESLOT_CTES}
SELECT station, dayofweek, hour, criticality, count(*) OVER (PARTITION BY station) AS n_critical
FROM slots WHERE criticality >= 0.15
QUALIFY row_number() OVER (
    PARTITION BY station ORDER BY criticality DESC, number_dayofweek, hour) = 1"""

STATION_CRITICAL_PERIODS = f"""WITH RECURSIVE {_TIMESLOT_CTES},
critical AS (
    SELECT *, (number_dayofweek - 1) * 24 + hour::INT AS h,
           count(*) OVER (PARTITION BY station) AS n_critical
    FROM slots WHERE criticality >= 0.15),
walked(station, dayofweek, hour, h, step) AS (
    SELECT station, dayofweek, hour, h, 1 FROM critical c
    WHERE n_critical = 168 AND h = 0 OR NOT EXISTS (
        SELECT 1 FROM critical p WHERE p.station = c.station AND (p.h + 1) % 168 = c.h)
    UNION ALL
    SELECT w.station, w.dayofweek, w.hour, c.h, step + 1
    FROM walked w JOIN critical c ON c.station = w.station AND c.h = (w.h + 1) % 168
    WHERE step < 168)
SELECT station, w.dayofweek, w.hour, count(*) AS n_hours, sum(total_rows)::BIGINT AS total_rows,
       sum(busy_rows)::BIGINT AS busy_rows, sum(c.busy_rows) / sum(c.total_rows) AS criticality
FROM walked w JOIN critical c USING (station, h) GROUP BY station, w.dayofweek, w.hour"""

CRITICALITY_CONFIDENCE = f"""WITH {_TIMESLOT_CTES},
terms AS (
    SELECT *, 1.96 ** 2 / total_rows AS q,
           1.96 * sqrt((criticality * (1 - criticality) + q / 4) / total_rows) AS margin
    FROM slots WHERE criticality >= 0.15)
SELECT station, dayofweek, hour, total_rows, criticality,
       (criticality + q / 2 - margin) / (1 + q) AS low,
       (criticality + q / 2 + margin) / (1 + q) AS high, low >= 0.15 AS certain
FROM terms"""

CRITICALITY_VALID_ONLY = f"""WITH {_TIMESLOT_CTES}
SELECT station, dayofweek, hour, criticality, invalid_rows, valid_criticality,
       coalesce(valid_criticality >= 0.15, false) AS confirmed
FROM slots WHERE criticality >= 0.15"""

CRITICALITY_WEEKLY_CHANGE = f"""WITH {READING_CTES},
weeks AS (
    SELECT station, date_trunc('week', ts)::DATE AS week_start, {CRITICALITY_AGGREGATES} FROM located GROUP BY ALL)
SELECT c.station, c.week_start, c.total_rows, c.criticality,
       p.criticality AS previous_criticality, c.criticality > p.criticality AS worse
FROM weeks c LEFT JOIN weeks p ON p.station = c.station AND p.week_start = c.week_start - 7"""

DISTRICT_CRITICALITY_TOTALS = f"""WITH {_TIMESLOT_CTES}
SELECT CASE grouping(district, dayofweek, hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'district' ELSE 'all' END AS level,
       district, dayofweek, hour, count(DISTINCT station) AS n_stations, {CRITICALITY_AGGREGATES}
FROM located LEFT JOIN districts USING (station)
GROUP BY ROLLUP (district, dayofweek, hour) HAVING total_rows > 0"""

DISTRICT_HOURLY_AVAILABILITY = f"""
SELECT (SELECT min(district) FROM stations WHERE station_id = station) AS district, snapshot_ts,
       count(*) AS n_stations, count(*) FILTER (free_slots = 0) AS n_full,
       sum(used_slots)::BIGINT AS used_slots, sum(free_slots)::BIGINT AS free_slots
FROM ({STATION_HOURLY_SNAPSHOTS}) GROUP BY district, snapshot_ts"""

STATIONS_FULL_TOGETHER = f"""WITH {_TIMESLOT_CTES},
full_hours AS (
    SELECT DISTINCT district, station, date_trunc('hour', ts) AS clock_hour
    FROM located JOIN districts USING (station) WHERE busy),
pairs AS (
    SELECT district, a.station AS station_a, b.station AS station_b, count(*) AS n
    FROM full_hours a JOIN full_hours b USING (district, clock_hour)
    WHERE a.station < b.station GROUP BY ALL HAVING n > 1)
SELECT district,
       row_number() OVER (PARTITION BY district ORDER BY n DESC, station_a, station_b)::INT AS rank,
       station_a, station_b, n
FROM pairs QUALIFY rank <= 10"""

STATION_NEARBY_ALTERNATIVES = f"""WITH {_TIMESLOT_CTES}, {_DISTANCE_CTES},
options AS (
    SELECT d.station, dayofweek, hour, other AS alternative, round(metres)::INT AS distance_m
    FROM distances d JOIN slots ON slots.station = other
    WHERE round(metres) <= 1000 AND criticality < 0.15
    QUALIFY row_number() OVER (
        PARTITION BY d.station, dayofweek, hour ORDER BY round(metres), other) = 1)
SELECT station, dayofweek, hour, criticality, alternative, distance_m
FROM slots LEFT JOIN options USING (station, dayofweek, hour) WHERE criticality >= 0.15"""

STATION_REBALANCING_MOVES = f"""WITH {_TIMESLOT_CTES}, {_DISTANCE_CTES},
shortages AS (
    SELECT station, dayofweek, hour FROM located GROUP BY ALL
    HAVING 100 * count(*) FILTER (busy) < 15 * count(*)
       AND 100 * count(*) FILTER (used = 0) >= 15 * count(*)),
options AS (
    SELECT d.station, dayofweek, hour, other AS destination, round(metres)::INT AS distance_m
    FROM distances d JOIN shortages ON shortages.station = other
    WHERE round(metres) <= 2000
    QUALIFY row_number() OVER (
        PARTITION BY d.station, dayofweek, hour ORDER BY round(metres), other) = 1)
SELECT station, dayofweek, hour, criticality, destination, distance_m
FROM slots LEFT JOIN options USING (station, dayofweek, hour) WHERE criticality >= 0.15"""

CRITICAL_STATION_HOTSPOTS = f"""WITH RECURSIVE {_TIMESLOT_CTES}, {_DISTANCE_CTES},
critical AS (
    SELECT station, dayofweek, hour FROM slots SEMI JOIN positions USING (station)
    WHERE criticality >= 0.15),
steps AS (
    SELECT d.station, other, dayofweek, hour
    FROM distances d JOIN critical ON critical.station = other WHERE metres <= 400),
reached(station, dayofweek, hour, root) AS (
    SELECT *, station FROM critical
    UNION
    SELECT other, dayofweek, hour, root FROM reached JOIN steps USING (station, dayofweek, hour))
SELECT station, dayofweek, hour, min(root) AS hotspot, count(*) AS n_stations
FROM reached GROUP BY ALL"""

CRITICALITY_MERGE = f"""WITH {READING_CTES},
slots AS (
    SELECT station, dayofweek, hour, count(*) AS total_rows,
           count(*) FILTER (busy AND is_old) / nullif(count(*) FILTER (is_old), 0)
               AS criticality_before,
           count(*) FILTER (busy) / count(*) AS criticality
    FROM (SELECT *, load_date < max(load_date) OVER () AS is_old FROM readings) GROUP BY ALL)
SELECT *, CASE WHEN criticality < 0.15 THEN 'left'
               WHEN criticality_before >= 0.15 THEN 'stayed' ELSE 'entered' END AS change
FROM slots WHERE criticality >= 0.15 OR criticality_before >= 0.15"""

DAILY_OCCUPANCY_LATE_UPDATE = f"""WITH {READING_CTES}
SELECT station, ts::DATE AS reading_date, {CRITICALITY_AGGREGATES}, max(load_date) AS last_load_date
FROM located GROUP BY ALL"""

STREAM_SLIDING_CRITICALITY = f"""WITH {READING_CTES},
placed AS (
    SELECT station, busy, date_trunc('hour', ts) - to_hours(unnest([0, 1, 2])) AS period_start
    FROM located)
SELECT station, period_start, {CRITICALITY_AGGREGATES} FROM placed GROUP BY ALL HAVING criticality >= 0.15"""
