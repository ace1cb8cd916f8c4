"""Brute-force DuckDB SQL for the spatial queries, over views named after the input tables."""

from stopwise.plans.shared_sql import (
    STOP_TABLES_SQL,
    VALID_POSITION_SQL,
    distance_km_sql,
    nearest_neighbour_sql,
)

NEAREST_CLUSTER_FOR_POINTS = f"""
WITH {STOP_TABLES_SQL},
assigned AS (
    SELECT point_id, near.* FROM (SELECT * FROM probe_points WHERE {VALID_POSITION_SQL}) p, LATERAL {nearest_neighbour_sql("p")} near)
SELECT point_id, nearest_stop, cluster_id, distance_km FROM probe_points LEFT JOIN assigned USING (point_id)"""

RECOVER_UNCLUSTERED_STOPS = f"""
WITH {STOP_TABLES_SQL},
lacking AS (
    SELECT DISTINCT naptan_id, latitude, longitude FROM points ANTI JOIN labelled USING (naptan_id)
    WHERE naptan_id <> 'null')
SELECT * FROM lacking p, LATERAL {nearest_neighbour_sql("p")} near"""

STOP_PAIRS_WITHIN_RADIUS = f"""
WITH {STOP_TABLES_SQL}
SELECT a.naptan_id AS stop_a, b.naptan_id AS stop_b, min({distance_km_sql("a", "b")}) AS distance_km
FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.004 AND a.latitude + 0.004
WHERE a.naptan_id < b.naptan_id AND {distance_km_sql("a", "b")} <= 0.35e0 GROUP BY ALL"""

STATION_GROUPS = f"""
WITH RECURSIVE {STOP_TABLES_SQL},
links AS (
    SELECT DISTINCT a.naptan_id AS one, b.naptan_id AS other
    FROM points a JOIN points b ON a.common_name = b.common_name
    WHERE a.naptan_id <> b.naptan_id AND {distance_km_sql("a", "b")} <= 0.35e0),
reach(naptan_id, reached) AS (
    SELECT naptan_id, naptan_id FROM points WHERE naptan_id IS NOT NULL
    UNION SELECT naptan_id, other FROM reach JOIN links ON reached = one)
SELECT naptan_id, min(reached) AS station_id, count(*) AS station_size FROM reach GROUP BY naptan_id"""
