"""DuckDB reference queries for each batch job's first-run output, over views named after the input tables."""

from stopwise.plans.shared_sql import (
    LOOKUP_RESPONSES_SQL,
    BACKLOG_SQL,
    LATEST_PUBLISHED_SQL,
    PREDICTIONS_SQL,
    SIGHTINGS_SQL,
    STOP_TABLES_SQL,
    VALID_POSITION_SQL,
    density,
    enriched_sql,
    local,
    seconds,
)

ENRICH_FEED_JOB = (
    f"WITH {PREDICTIONS_SQL}, {enriched_sql('predictions')} SELECT * FROM enriched"
)

ENRICH_ARRIVAL_HISTORY = f"WITH {enriched_sql('arrivals')} SELECT * FROM enriched"

EXPORT_LATEST_SNAPSHOT = f"""
WITH {LATEST_PUBLISHED_SQL}, {enriched_sql("latest")}
SELECT nullif(vehicle_id, '') AS vehicle_id, nullif(naptan_id, '') AS naptan_id, time_to_station, latitude, longitude,
       cluster_id, pull_time
FROM enriched"""

FEED_RESPONSE_AUDIT = f"""
WITH {PREDICTIONS_SQL},
counted AS (SELECT response_id, count(*) AS total FROM predictions GROUP BY response_id)
SELECT r.response_id, r.pulled_at,
       CASE WHEN r.http_status IS DISTINCT FROM 200 THEN 'failed' WHEN items IS NULL THEN 'malformed'
            WHEN total IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(total, 0) AS predictions,
       total IS NOT NULL AND EXISTS (
           SELECT 1 FROM pages o WHERE o.pulled_at = r.pulled_at AND o.body = r.body AND o.response_id < r.response_id
       ) AS is_repeat,
       EXISTS (
           SELECT 1 FROM feed_responses o WHERE o.pulled_at > r.pulled_at AND o.received_at < r.received_at
       ) AS is_late
FROM feed_responses r LEFT JOIN pages USING (response_id) LEFT JOIN counted USING (response_id)"""

DISCOVER_STOPS_JOB = f"""
WITH {BACKLOG_SQL}, {LOOKUP_RESPONSES_SQL}
SELECT naptan_id, earlier_failures, http_status, coalesce(is_good, false) AS is_stored, common_name, latitude, longitude
FROM (SELECT * FROM backlog ORDER BY earlier_failures, naptan_id LIMIT 300)
LEFT JOIN (SELECT * FROM answers WHERE is_current) USING (naptan_id)"""

BULK_LOOKUP_JOB = """
WITH parsed AS (
    SELECT request_id, string_split(naptan_ids, ',') AS ids,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM bulk_responses WHERE http_status = 200),
pairs AS (
    SELECT request_id, generate_subscripts(ids, 1) AS place, unnest(ids) AS naptan_id, unnest(items) AS item
    FROM parsed WHERE len(ids) = len(items))
SELECT request_id, place::INTEGER AS item_no, naptan_id, item ->> 'commonName' AS common_name,
       TRY_CAST(item ->> 'lat' AS DOUBLE) AS latitude, TRY_CAST(item ->> 'lon' AS DOUBLE) AS longitude
FROM pairs WHERE json_type(item) = 'OBJECT'"""

_RECORDS = r"""
lines AS (SELECT *, unnest(regexp_split_to_array(csv_text, '\r?\n')) AS line FROM stop_files),
split AS (
    SELECT *, [CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines WHERE line <> ''),
records AS (
    SELECT file_id, nullif(fields[1], '') AS naptan_id, nullif(fields[2], '') AS common_name,
           TRY_CAST(fields[3] AS DOUBLE) AS latitude, TRY_CAST(fields[4] AS DOUBLE) AS longitude,
           try_strptime(regexp_extract(file_path, 'year=.*minute=\d+'), 'year=%Y/month=%m/day=%d/hour=%H/minute=%M')
               AS batch_minute,
           modified_at
    FROM split WHERE fields[1] <> 'naptanId' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){4}'))"""

FLAT_CATALOGUE_TOPUP_JOB = f"""
WITH {PREDICTIONS_SQL}, {LOOKUP_RESPONSES_SQL}, {_RECORDS}
SELECT naptan_id, common_name, latitude, longitude FROM answers
WHERE is_current AND is_good AND naptan_id <> 'null' AND naptan_id IN (
    SELECT naptan_id FROM predictions EXCEPT SELECT fields[1] FROM split WHERE fields[1] <> 'naptanId')"""

READ_STOP_FILES = f"WITH {_RECORDS} SELECT * EXCLUDE (modified_at) FROM records"

_AS_READ_BACK = "nullif(naptan_id, '') AS naptan_id, nullif(common_name, '') AS common_name, latitude, longitud AS longitude"
_FOLDER_FORMAT = "'year=%Y/month=%m/day=%d/hour=%H/minute=%M'"

WRITE_STOPS_PARTITIONED = f"""
SELECT {_AS_READ_BACK}, strftime(added_at, {_FOLDER_FORMAT}) AS folder
FROM stops WHERE naptan_id IS DISTINCT FROM 'naptanId'"""

CATALOGUE_BOOTSTRAP_JOB = f"""
SELECT {_AS_READ_BACK}, strftime((SELECT max(added_at) FROM stops), {_FOLDER_FORMAT}) AS folder
FROM (SELECT * FROM stops QUALIFY count(*) OVER (PARTITION BY naptan_id) = 1)
WHERE naptan_id IS DISTINCT FROM 'naptanId'"""

_WINS = """row_number() OVER (
    PARTITION BY naptan_id ORDER BY added_at DESC, latitude DESC, longitude DESC, common_name DESC NULLS LAST) = 1"""

UPSERT_STOP_CATALOGUE = f"""
WITH {STOP_TABLES_SQL}, {_RECORDS},
candidates AS (
    SELECT * FROM points
    UNION ALL SELECT naptan_id, common_name, latitude, longitude, modified_at FROM records WHERE {VALID_POSITION_SQL}),
winners AS (SELECT * FROM candidates QUALIFY {_WINS}),
holders AS (SELECT * FROM points QUALIFY {_WINS})
SELECT naptan_id, w.common_name, w.latitude, w.longitude, w.added_at AS as_of,
       CASE WHEN h.added_at IS NULL THEN 'inserted'
            WHEN w.common_name IS DISTINCT FROM h.common_name OR w.latitude <> h.latitude OR w.longitude <> h.longitude
            THEN 'updated' ELSE 'unchanged' END AS change
FROM winners w LEFT JOIN holders h USING (naptan_id) WHERE naptan_id NOT IN ('null', 'naptanId')"""

BULK_DISCOVERY_JOB = f"""
WITH {BACKLOG_SQL}, {LOOKUP_RESPONSES_SQL},
queue AS (SELECT *, row_number() OVER (ORDER BY earlier_failures, naptan_id) - 1 AS place FROM backlog),
asked AS (
    SELECT *, bool_or(contains(naptan_id, ',') OR http_status >= 500) OVER (PARTITION BY place // 20) AS has_failed,
           CASE WHEN has_failed THEN 'failed' WHEN is_good THEN 'stored' ELSE 'missing' END AS outcome
    FROM queue LEFT JOIN (SELECT * FROM answers WHERE is_current) USING (naptan_id))
SELECT naptan_id, place // 20 AS batch_no, (place % 20 + 1)::INTEGER AS item_no, outcome,
       CASE WHEN outcome = 'stored' THEN common_name END AS common_name,
       CASE WHEN outcome = 'stored' THEN latitude END AS latitude,
       CASE WHEN outcome = 'stored' THEN longitude END AS longitude
FROM asked"""

REFRESH_CYCLE_JOB = f"""
WITH {PREDICTIONS_SQL},
as_stored AS (SELECT * REPLACE (nullif(vehicle_id, '') AS vehicle_id) FROM predictions), {density("as_stored")},
ordered AS (
    SELECT pulled_at, row_number() OVER (ORDER BY complete_at, pulled_at) AS cycle_no,
           pulled_at IN (SELECT pulled_at FROM predictions) AS is_filled
    FROM (SELECT pulled_at, max(received_at) AS complete_at FROM feed_responses GROUP BY pulled_at)),
cycles AS (SELECT *, max(pulled_at) FILTER (is_filled) OVER (ORDER BY cycle_no) AS shown_at FROM ordered)
SELECT cycle_no, c.pulled_at,
       CASE WHEN NOT is_filled THEN 'empty' WHEN shown_at > c.pulled_at THEN 'late' ELSE 'published' END AS outcome,
       cluster_id, buses_approaching, latitude, longitude, density_norm, color,
       strftime({local("d.pulled_at")}, '%Y-%m-%d %H:%M:%S') AS last_updated
FROM cycles c LEFT JOIN density d ON d.pulled_at = shown_at"""

STOP_CALL_LOG_JOB = f"""
WITH {SIGHTINGS_SQL},
reports AS (
    SELECT *, feed_ts + to_seconds(time_to_station) AS expected_at
    FROM traceable WHERE feed_ts IS NOT NULL AND time_to_station BETWEEN -1800 AND 1800
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, naptan_id, feed_ts ORDER BY time_to_station, line_id NULLS LAST) = 1),
compared AS (
    SELECT *, lag(expected_at) OVER (PARTITION BY vehicle_id, naptan_id ORDER BY feed_ts) AS expected_before
    FROM reports),
grouped AS (
    SELECT *, count(*) FILTER (abs({seconds("expected_before", "expected_at")}) > 120)
              OVER (PARTITION BY vehicle_id, naptan_id ORDER BY feed_ts) AS call_no
    FROM compared)
SELECT vehicle_id, naptan_id, min(feed_ts) AS first_report_at, max(feed_ts) AS last_report_at, count(*) AS reports,
       last(line_id ORDER BY feed_ts) AS line_id, arg_max(expected_at, feed_ts) AS arrival_at,
       arg_max(time_to_station, feed_ts) AS lead_seconds,
       {seconds("arg_min(expected_at, feed_ts)", "arg_max(expected_at, feed_ts)")} AS slip_seconds
FROM grouped GROUP BY vehicle_id, naptan_id, call_no"""
