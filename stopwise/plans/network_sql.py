"""The network queries in DuckDB SQL, over views named after the input tables."""

from stopwise.plans.shared_sql import SIGHTINGS_SQL, seconds

LINE_HEADWAYS = f"""
WITH {SIGHTINGS_SQL},
buses AS (
    SELECT pulled_at, line_id, naptan_id, vehicle_id, min(time_to_station) AS due
    FROM traceable WHERE line_id IS NOT NULL AND time_to_station BETWEEN 0 AND 1800 GROUP BY ALL),
spaced AS (SELECT *, due - lag(due) OVER (PARTITION BY pulled_at, line_id, naptan_id ORDER BY due) AS gap FROM buses)
SELECT line_id, naptan_id, count(*) AS gaps, avg(gap) AS mean_gap, min(gap) AS min_gap, max(gap) AS max_gap,
       count(*) FILTER (gap <= 60) AS bunched
FROM spaced WHERE gap IS NOT NULL GROUP BY ALL"""

SEGMENT_RUN_TIMES = f"""
WITH {SIGHTINGS_SQL},
calls AS (
    SELECT DISTINCT pulled_at, vehicle_id, time_to_station, naptan_id
    FROM traceable WHERE time_to_station BETWEEN 0 AND 1800),
steps AS (
    SELECT vehicle_id, lag(naptan_id) OVER w AS from_stop, naptan_id AS to_stop,
           time_to_station - lag(time_to_station) OVER w AS duration
    FROM calls WINDOW w AS (PARTITION BY pulled_at, vehicle_id ORDER BY time_to_station, naptan_id))
SELECT from_stop, to_stop, count(*) AS hops, count(DISTINCT vehicle_id) AS vehicles,
       median(duration)::DOUBLE AS median_seconds, min(duration) AS min_seconds, max(duration) AS max_seconds
FROM steps WHERE from_stop <> to_stop GROUP BY ALL"""

PREDICTION_ACCURACY = f"""
WITH {SIGHTINGS_SQL},
paired AS (
    SELECT far.due, {seconds("far.pulled_at", "near.pulled_at")} AS waited, near.due AS rest
    FROM (SELECT * FROM sightings WHERE due > 60 AND due <= 1200) far
    ASOF JOIN (SELECT * FROM sightings WHERE due <= 60) near
      ON far.vehicle_id = near.vehicle_id AND far.naptan_id = near.naptan_id AND far.pulled_at < near.pulled_at),
errors AS (SELECT ceil(due / 60)::INTEGER AS lead_minutes, waited + rest - due AS miss FROM paired WHERE waited <= 1800)
SELECT lead_minutes, count(*) AS pairs, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       count(*) FILTER (abs(miss) <= 60) AS within_minute
FROM errors GROUP BY lead_minutes"""
