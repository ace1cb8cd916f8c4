"""Batch DuckDB SQL equivalents of the streaming jobs' final results, over views named after the input tables."""

from stopwise.plans.shared_sql import (
    LOOKUP_RESPONSES_SQL,
    BACKLOG_SQL,
    PLACED_SQL,
    PREDICTIONS_SQL,
    PULLS_SQL,
    density,
    enriched_sql,
    seconds,
)

MESSAGE_LOG_STREAM = """
SELECT message_id, octet_length(payload) AS payload_bytes, 'Received message: ' || try(decode(payload)) AS log_line
FROM run_messages"""

MESSAGE_RATES_STREAM = """
SELECT topic, date_trunc('minute', published_at) AS minute_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (try(decode(payload)) IS NULL) AS undecodable
FROM (SELECT message_id, topic, published_at, payload, count(*) AS copies FROM run_messages GROUP BY ALL)
GROUP BY ALL"""

ENRICH_FEED_STREAM = f"""
WITH {PREDICTIONS_SQL},
newest AS (SELECT * FROM predictions WHERE pulled_at = (SELECT max(pulled_at) FROM predictions)), {enriched_sql("newest")}
SELECT * FROM enriched"""

DENSITY_REFRESH_STREAM = f"""
WITH newest AS (SELECT * FROM arrivals WHERE pulled_at = (SELECT max(pulled_at) FROM arrivals)), {density("newest")}
SELECT * FROM density"""

DISCOVER_STOPS_STREAM = f"""
WITH {BACKLOG_SQL}, {LOOKUP_RESPONSES_SQL}
SELECT naptan_id, common_name, latitude, longitude FROM backlog JOIN answers USING (naptan_id)
WHERE is_current AND is_good"""

CLUSTER_TRAFFIC_WINDOWS_STREAM = f"""
WITH {PLACED_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, feed_ts) AS window_start, cluster_id, count(*) AS predictions,
       count(DISTINCT vehicle_id) AS buses
FROM placed WHERE feed_ts IS NOT NULL AND time_to_station <= 600 GROUP BY ALL"""

CROWDING_ALERTS_STREAM = f"""
WITH {PLACED_SQL}, {PULLS_SQL},
crowded AS (
    SELECT *, pull_no - row_number() OVER (PARTITION BY cluster_id ORDER BY pulled_at) AS run
    FROM bus_counts JOIN pulls USING (pulled_at) WHERE buses >= 5)
SELECT cluster_id, min(pulled_at) AS raised_at, last(next_at ORDER BY pulled_at) AS cleared_at, count(*) AS snapshots,
       max(buses) AS peak_buses
FROM crowded GROUP BY cluster_id, run"""

VEHICLE_LAST_SEEN_STREAM = """
WITH fleet AS (
    SELECT vehicle_id, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen, count(*) AS predictions
    FROM arrivals WHERE vehicle_id <> '' GROUP BY vehicle_id),
next_calls AS (
    SELECT vehicle_id, pulled_at AS last_seen, naptan_id AS next_stop, line_id, time_to_station
    FROM arrivals WHERE time_to_station >= 0 AND naptan_id <> 'null'
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, pulled_at ORDER BY time_to_station, naptan_id, line_id NULLS LAST) = 1)
SELECT * FROM fleet LEFT JOIN next_calls USING (vehicle_id, last_seen)"""

VEHICLE_SESSIONS_STREAM = f"""
WITH steps AS (
    SELECT *, lag(pulled_at) OVER (PARTITION BY vehicle_id ORDER BY pulled_at) AS previous_at
    FROM (SELECT DISTINCT vehicle_id, pulled_at FROM arrivals WHERE vehicle_id <> '')),
spells AS (
    SELECT *, count(*) FILTER ({seconds("previous_at", "pulled_at")} > 120)
              OVER (PARTITION BY vehicle_id ORDER BY pulled_at) AS spell
    FROM steps)
SELECT vehicle_id, min(pulled_at) AS started_at, max(pulled_at) AS ended_at, count(DISTINCT pulled_at) AS snapshots,
       count(*) AS predictions, count(DISTINCT line_id) AS line_count
FROM arrivals JOIN spells USING (vehicle_id, pulled_at) GROUP BY vehicle_id, spell"""

DEDUPE_PREDICTIONS_STREAM = """
SELECT vehicle_id, naptan_id, line_id, feed_ts, time_to_station, min(pulled_at) AS first_pulled_at,
       max(pulled_at) AS last_pulled_at, count(*) AS copies
FROM arrivals GROUP BY ALL"""
