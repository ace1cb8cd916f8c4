"""DuckDB SQL equivalents of the catalogue queries, run against views named after the input tables."""

from stopwise.plans.shared_sql import LOOKUP_RESPONSES_SQL, BACKLOG_SQL, STOP_TABLES_SQL

PARSE_STOP_RESPONSES = f"""
WITH {LOOKUP_RESPONSES_SQL}
SELECT response_id, fetched_at, naptan_id, common_name, latitude, longitude, is_current FROM answers WHERE is_good"""

FAILED_LOOKUPS = """
WITH failed AS (
    SELECT * FROM lookup_failures
    UNION ALL SELECT naptan_id, fetched_at, http_status FROM stop_responses WHERE http_status IS DISTINCT FROM 200),
last_failures AS (
    SELECT naptan_id, count(*) OVER (PARTITION BY naptan_id) AS failures, failed_at AS last_failed_at,
           http_status AS last_status
    FROM failed
    QUALIFY row_number() OVER (PARTITION BY naptan_id ORDER BY failed_at DESC, http_status DESC NULLS LAST) = 1)
SELECT *, EXISTS (SELECT 1 FROM stop_responses r
                  WHERE r.naptan_id = f.naptan_id AND r.http_status = 200 AND r.fetched_at > f.last_failed_at
                 ) AS succeeded_since
FROM last_failures f"""

LOOKUP_BATCHES = f"""
WITH {BACKLOG_SQL},
queue AS (SELECT *, (row_number() OVER (ORDER BY earlier_failures, naptan_id) - 1) // 20 AS batch_no FROM backlog)
SELECT batch_no, batch_no // 15 AS run_no,
       string_agg(naptan_id, ',' ORDER BY earlier_failures, naptan_id) AS naptan_ids, count(*)::INTEGER AS id_count
FROM queue GROUP BY batch_no"""

STOP_CHANGE_HISTORY = f"""
WITH {STOP_TABLES_SQL},
per_run AS (
    SELECT * FROM catalogue WHERE naptan_id NOT IN ('null', 'naptanId')
    QUALIFY row_number() OVER (
        PARTITION BY naptan_id, added_at
        ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST, common_name DESC NULLS LAST) = 1),
starts AS (
    SELECT * FROM per_run WINDOW w AS (PARTITION BY naptan_id ORDER BY added_at)
    QUALIFY row_number() OVER w = 1 OR common_name IS DISTINCT FROM lag(common_name) OVER w
         OR latitude IS DISTINCT FROM lag(latitude) OVER w OR longitude IS DISTINCT FROM lag(longitude) OVER w)
SELECT naptan_id, (row_number() OVER v)::INTEGER AS version_no, common_name, latitude, longitude,
       added_at AS valid_from, lead(added_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY naptan_id ORDER BY added_at)"""

STOP_COVERAGE = f"""
WITH {STOP_TABLES_SQL},
ids AS (SELECT naptan_id FROM arrivals UNION SELECT naptan_id FROM stops UNION SELECT naptan_id FROM clustered_stops),
feed AS (SELECT naptan_id, count(*) AS total, max(pulled_at) AS last_seen FROM arrivals GROUP BY naptan_id)
SELECT naptan_id, total IS NOT NULL AS in_feed,
       EXISTS (SELECT 1 FROM stops s WHERE s.naptan_id = ids.naptan_id) AS in_catalogue,
       EXISTS (SELECT 1 FROM labelled c WHERE c.naptan_id = ids.naptan_id) AS in_clusters,
       coalesce(total, 0) AS feed_rows, last_seen
FROM ids LEFT JOIN feed USING (naptan_id) WHERE naptan_id IS NOT NULL"""

DATASET_SIZES = f"""
WITH {BACKLOG_SQL}
SELECT 'arrivals' AS dataset, count(*) AS row_count, count(DISTINCT naptan_id) AS stop_ids FROM arrivals
UNION ALL SELECT 'stops', count(*), count(DISTINCT naptan_id) FROM stops
UNION ALL SELECT 'clustered_stops', count(*), count(DISTINCT naptan_id) FROM clustered_stops
UNION ALL SELECT 'backlog', count(*), count(*) FROM backlog"""

CLUSTER_TABLE_STALENESS = f"""
WITH {STOP_TABLES_SQL},
listed AS (SELECT naptan_id, count(*) AS total FROM catalogue GROUP BY naptan_id),
kept AS (SELECT naptan_id, count(*) AS total FROM labelled GROUP BY naptan_id),
moved AS (
    (SELECT naptan_id, latitude, longitude FROM catalogue EXCEPT SELECT naptan_id, latitude, longitude FROM labelled)
    UNION
    (SELECT naptan_id, latitude, longitude FROM labelled EXCEPT SELECT naptan_id, latitude, longitude FROM catalogue)),
renamed AS (
    (SELECT naptan_id, common_name FROM catalogue EXCEPT SELECT naptan_id, common_name FROM labelled)
    UNION (SELECT naptan_id, common_name FROM labelled EXCEPT SELECT naptan_id, common_name FROM catalogue))
SELECT * FROM (
    SELECT naptan_id, CASE
               WHEN kept.total IS NULL THEN 'unclustered'
               WHEN listed.total IS NULL THEN 'retired'
               WHEN naptan_id IN (SELECT naptan_id FROM moved) THEN 'moved'
               WHEN naptan_id IN (SELECT naptan_id FROM renamed) THEN 'renamed' END AS difference,
           coalesce(listed.total, 0) AS catalogue_rows, coalesce(kept.total, 0) AS clustered_rows
    FROM listed FULL JOIN kept USING (naptan_id))
WHERE difference IS NOT NULL AND naptan_id NOT IN ('null', 'naptanId')"""

STOP_MAP_POINTS = f"""
WITH {STOP_TABLES_SQL},
shaded AS (SELECT *, ('0x' || md5(coalesce(common_name, ''))[:8])::BIGINT % 255 AS h FROM points)
SELECT common_name, latitude, longitude, [h, 3 * h % 255, 7 * h % 255]::INTEGER[] AS color,
       avg(latitude) OVER () AS centre_latitude, avg(longitude) OVER () AS centre_longitude
FROM shaded"""
