"""The feed queries in DuckDB SQL, over views named after the input tables."""

from stopwise.plans.shared_sql import (
    PREDICTIONS_SQL,
    PULLS_SQL,
    SIGHTINGS_SQL,
    enriched_sql,
    local,
    seconds,
)

PARSE_FEED_RESPONSES = f"WITH {PREDICTIONS_SQL} SELECT * FROM predictions"

STATION_ARRIVALS = (
    "SELECT * FROM arrivals WHERE station_name = 'Quillmoor Cross Interchange'"
)


def _listing_sql(group_column: str, tiebreak_column: str) -> str:
    return f"""
    SELECT pulled_at, row_no, {group_column},
           CASE WHEN {group_column} IS NOT NULL
                THEN row_number() OVER (PARTITION BY pulled_at, {group_column} ORDER BY row_no) END AS call_no,
           time_to_station, {tiebreak_column}, line_id
    FROM (SELECT *, row_number() OVER (
              PARTITION BY pulled_at
              ORDER BY {group_column} NULLS LAST, time_to_station NULLS LAST, {tiebreak_column} NULLS LAST, line_id NULLS LAST) AS row_no
          FROM arrivals)"""


ARRIVALS_BY_VEHICLE = _listing_sql("vehicle_id", "naptan_id")

ARRIVALS_BY_STOP = _listing_sql("naptan_id", "vehicle_id")

UNMATCHED_ARRIVALS = f"WITH {enriched_sql('arrivals')} SELECT * FROM unmatched LEFT JOIN recovered USING (naptan_id)"

ENRICHMENT_AUDIT = f"""
WITH {enriched_sql("arrivals")},
fates AS (
    SELECT pulled_at, naptan_id, CASE
        WHEN naptan_id IN (SELECT naptan_id FROM labelled) THEN 'matched'
        WHEN naptan_id IS NULL OR naptan_id = 'null' THEN 'no_id'
        WHEN naptan_id IN (SELECT naptan_id FROM recovered) THEN 'recovered'
        ELSE 'unresolved' END AS fate
    FROM arrivals)
SELECT pulled_at, count(*) AS feed_rows, count(*) FILTER (fate = 'matched') AS matched_rows,
       count(*) FILTER (fate = 'no_id') AS no_id_rows, count(*) FILTER (fate = 'recovered') AS recovered_rows,
       count(*) FILTER (fate = 'unresolved') AS unresolved_rows,
       count(DISTINCT naptan_id) FILTER (fate = 'unresolved') AS unresolved_stops,
       (SELECT count(*) FROM enriched e WHERE e.pulled_at = fates.pulled_at) AS enriched_rows
FROM fates GROUP BY pulled_at"""

SNAPSHOT_QUALITY_REPORT = f"""
WITH {PULLS_SQL},
counts AS (
    SELECT pulled_at, count(*) AS feed_rows, count(*) FILTER (coalesce(vehicle_id, '') = '') AS no_vehicle,
           count(*) FILTER (coalesce(naptan_id, 'null') = 'null') AS no_stop,
           count(*) FILTER (time_to_station IS NULL) AS no_time,
           count(*) FILTER ({seconds("feed_ts", "pulled_at")} > 60) AS stale_rows
    FROM arrivals GROUP BY pulled_at),
unique_rows AS (SELECT pulled_at, count(*) AS kept FROM (SELECT DISTINCT * FROM arrivals) GROUP BY pulled_at),
runs AS (SELECT pulled_at, min(finished_at) AS published_at FROM snapshot_runs WHERE outcome = 'published' GROUP BY ALL)
SELECT pulled_at, {local("pulled_at")} AS pull_time, {seconds("previous_at", "pulled_at")} AS gap_seconds, feed_rows,
       feed_rows - kept AS repeated_rows, no_vehicle, no_stop, no_time, stale_rows, published_at
FROM pulls JOIN counts USING (pulled_at) JOIN unique_rows USING (pulled_at) LEFT JOIN runs USING (pulled_at)"""

SNAPSHOT_DIFF = f"""
WITH {PULLS_SQL}, {SIGHTINGS_SQL},
carried AS (
    SELECT next_at AS pulled_at, vehicle_id, naptan_id, due AS seconds_before,
           due - {seconds("pulled_at", "next_at")} AS expected
    FROM sightings JOIN pulls USING (pulled_at) WHERE next_at IS NOT NULL)
SELECT pulled_at, vehicle_id, naptan_id,
       CASE WHEN expected IS NULL THEN 'added' WHEN due IS NULL THEN 'removed' ELSE 'shifted' END AS change,
       seconds_before, due AS seconds_now
FROM sightings FULL JOIN carried USING (pulled_at, vehicle_id, naptan_id)
WHERE coalesce(abs(due - expected) >= 60, true)"""
