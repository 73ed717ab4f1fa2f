"""DuckDB reference SQL for the station reading queries."""

from tallyard.plans.shared_sql import (
    READING_CTES,
    REGISTER_RECORDS,
    STATION_RECORDS,
    parse_timestamp_sql,
    parse_double_sql,
    parse_integer_sql,
)

REGISTER_TSV_INGEST = f"""WITH
typed AS (
    SELECT line, f, {parse_integer_sql("f[1]")} AS station, nullif(f[2], '') AS used_slots,
           nullif(f[3], '') AS free_slots, {parse_timestamp_sql("f[4]")} AS ts
    FROM {REGISTER_RECORDS}),
judged AS (
    SELECT CASE WHEN len(f) <> 4 THEN 'bad_shape' WHEN station IS NULL THEN 'bad_station'
                WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status, *
    FROM typed)
SELECT * EXCLUDE (line, f) FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT status, line AS bad_line FROM judged WHERE status <> 'ok'"""

STATIONS_TSV_INGEST = f"""WITH
typed AS (
    SELECT line, f, {parse_integer_sql("f[1]")} AS station_id, nullif(f[2], '') AS station_name,
           {parse_double_sql("f[3]")} AS longitude, {parse_double_sql("f[4]")} AS latitude,
           nullif(f[5], '') AS district
    FROM {STATION_RECORDS}),
judged AS (
    SELECT CASE WHEN len(f) <> 5 THEN 'bad_shape' WHEN station_id IS NULL THEN 'bad_station'
                WHEN f[3] <> '' AND longitude IS NULL OR f[4] <> '' AND latitude IS NULL
                THEN 'bad_number' ELSE 'ok' END AS status, *
    FROM typed)
SELECT * EXCLUDE (line, f) FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT status, line AS bad_line FROM judged WHERE status <> 'ok'"""

REGISTER_TYPE_INFERENCE = f"""WITH
cells AS (
    SELECT file_name, unnest(['station', 'used_slots', 'free_slots', 'timestamp']) AS column_name,
           nullif(unnest(f[1:4]), '') AS v
    FROM {REGISTER_RECORDS})
SELECT file_name, column_name,
       CASE count(v)
           WHEN 0 THEN 'string'
           WHEN count({parse_integer_sql("v", "INT")}) THEN 'int'
           WHEN count({parse_integer_sql("v")}) THEN 'bigint'
           WHEN count({parse_double_sql("v")}) THEN 'double'
           WHEN count({parse_timestamp_sql("v")}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(v) AS n_values, count(*) - count(v) AS n_missing
FROM cells GROUP BY file_name, column_name"""

READINGS_CLEAN = f"""WITH {READING_CTES}
SELECT station, ts, coalesce(used, 0) AS used_slots, coalesce(free, 0) AS free_slots,
       used IS NOT NULL AS used_valid, free IS NOT NULL AS free_valid,
       dayofweek, number_dayofweek, hour
FROM readings"""

STATION_FEED_QUALITY = f"""WITH {READING_CTES}
SELECT station, count(*) AS total_rows,
       count(*) - count(free) AS invalid_free, count(*) - count(used) AS invalid_used,
       count(*) FILTER (used < 0 OR free < 0) AS negative_rows,
       count(*) FILTER (used = 0 AND free = 0) AS both_zero_rows,
       count(*) - count(ts) AS no_time_rows, count(ts) - count(DISTINCT ts) AS repeated_rows,
       count(*) FILTER (load_date > ts::DATE) AS late_rows
FROM readings GROUP BY station"""

STATION_LIST_AUDIT = """WITH
heard AS (SELECT station, count(*) AS n FROM station_readings GROUP BY station),
listed AS (
    SELECT station_id AS station, count(*) AS n,
           count(DISTINCT (station_name, longitude, latitude, district)) AS n_variants
    FROM stations GROUP BY station_id)
SELECT station, coalesce(heard.n, 0) AS n_readings, coalesce(listed.n, 0) AS n_listings,
       CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN n_variants > 1 THEN 'conflicting'
            WHEN listed.n > 1 THEN 'repeated' WHEN heard.n IS NULL THEN 'silent'
            ELSE 'ok' END AS status
FROM heard FULL JOIN listed USING (station) WHERE station IS NOT NULL"""

CRITICALITY_TIME_WEIGHTED = f"""WITH {READING_CTES},
states AS (
    SELECT station, date_trunc('second', ts) AS began, bool_or(busy) AS busy
    FROM located GROUP BY ALL),
spans AS (
    SELECT *, least(lead(began) OVER (PARTITION BY station ORDER BY began),
                    began + INTERVAL 2 HOUR) AS ended
    FROM states),
hours AS (SELECT *, date_trunc('hour', began) + to_hours(unnest([0, 1, 2])) AS h FROM spans),
parts AS (
    SELECT *, date_diff('second', greatest(began, h), least(ended, h + INTERVAL 1 HOUR)) AS s
    FROM hours)
SELECT station, strftime(h, '%a') AS dayofweek, hour(h)::VARCHAR AS hour,
       sum(s)::BIGINT AS covered_seconds, sum(s * busy::INT)::BIGINT AS busy_seconds,
       sum(s * busy::INT) / sum(s) AS criticality
FROM parts WHERE s > 0 GROUP BY ALL"""

STATION_FULL_EPISODES = f"""WITH {READING_CTES},
states AS (SELECT station, ts, bool_or(busy) AS busy FROM located GROUP BY ALL),
marked AS (
    SELECT *, lead(ts) OVER history AS next_ts,
           (lag(busy) OVER history AND ts <= lag(ts) OVER history + INTERVAL 2 HOUR) IS NOT TRUE
               AS opens
    FROM states WINDOW history AS (PARTITION BY station ORDER BY ts)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station ORDER BY ts) AS episode
    FROM marked WHERE busy)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_states,
       CASE WHEN max(next_ts) > max(ts) AND max(next_ts) <= max(ts) + INTERVAL 2 HOUR
            THEN max(next_ts) END AS freed_ts
FROM numbered GROUP BY station, episode"""

STATION_WAITING_TIMES = f"""WITH
ended AS (
    SELECT station,
           date_diff('second', date_trunc('second', start_ts), date_trunc('second', freed_ts)) / 60
               AS length
    FROM ({STATION_FULL_EPISODES}) WHERE freed_ts IS NOT NULL)
SELECT station, count(*) AS n_episodes, avg(length) AS mean_minutes, max(length) AS longest_minutes,
       sum(length * length / 2) / nullif(sum(length), 0) AS expected_wait_minutes
FROM ended GROUP BY station"""

STATION_REPORTING_GAPS = f"""WITH {READING_CTES},
times AS (SELECT DISTINCT station, date_trunc('second', ts) AS t FROM located),
steps AS (
    SELECT station, t AS gap_start, lead(t) OVER (PARTITION BY station ORDER BY t) AS gap_end
    FROM times)
SELECT *, date_diff('second', gap_start, coalesce(gap_end, (SELECT max(t) FROM times)))
          AS gap_seconds
FROM steps WHERE gap_seconds > 7200"""

STATION_TIMESLOT_FLOWS = f"""WITH {READING_CTES},
states AS (SELECT station, ts, dayofweek, hour, max(used) AS used FROM usable GROUP BY ALL),
steps AS (
    SELECT *, used - lag(used) OVER history AS change FROM states
    WINDOW history AS (PARTITION BY station ORDER BY ts)
    QUALIFY ts <= lag(ts) OVER history + INTERVAL 2 HOUR)
SELECT station, dayofweek, hour, count(*) AS n_steps,
       sum(greatest(change, 0))::BIGINT AS arrivals, sum(greatest(-change, 0))::BIGINT AS departures
FROM steps GROUP BY ALL"""

STATION_HOURLY_SNAPSHOTS = f"""WITH {READING_CTES},
offers AS (
    SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1, 2])) AS snapshot_ts FROM usable)
SELECT station, snapshot_ts, ts AS reading_ts, used AS used_slots, free AS free_slots
FROM offers WHERE ts <= snapshot_ts AND ts > snapshot_ts - INTERVAL 2 HOUR
QUALIFY row_number() OVER (
    PARTITION BY station, snapshot_ts ORDER BY ts DESC, free, used DESC) = 1"""

STREAM_BUSY_INCIDENTS = f"""WITH {READING_CTES},
marked AS (
    SELECT station, ts,
           ts > lag(ts) OVER (PARTITION BY station ORDER BY ts) + INTERVAL 60 MINUTE AS after_pause
    FROM located WHERE busy),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station ORDER BY ts) AS incident
    FROM marked)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS busy_rows
FROM numbered GROUP BY station, incident"""

STREAM_STATION_STATUS = f"""WITH {READING_CTES}
SELECT station, ts, used AS used_slots, free AS free_slots, free = 0 AS is_full
FROM usable
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, free, used DESC) = 1"""
