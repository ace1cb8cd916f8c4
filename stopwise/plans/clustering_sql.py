"""Brute-force DuckDB SQL for DBSCAN and the stored cluster metrics, over views named after the input tables."""

from stopwise.plans.shared_sql import STOP_TABLES_SQL, distance_km_sql


def _dbscan_sql(radius_m: int) -> str:
    """Build the ``roles`` CTE: each point with its DBSCAN role and ``root``, its cluster's lowest core point rank."""
    return f"""{STOP_TABLES_SQL},
    ranked AS (SELECT *, row_number() OVER (ORDER BY naptan_id NULLS LAST, latitude, longitude) AS n FROM points),
    pairs AS (
        SELECT a.n, b.n AS m
        FROM ranked a JOIN ranked b
          ON b.latitude BETWEEN a.latitude - {radius_m}e-5 AND a.latitude + {radius_m}e-5
        WHERE {distance_km_sql("a", "b")} <= {radius_m}e-3),
    cores AS (SELECT n FROM pairs GROUP BY n HAVING count(*) >= 4),
    links AS (SELECT * FROM pairs WHERE n IN (SELECT n FROM cores) AND m IN (SELECT n FROM cores)),
    reach(root, n) AS (
        SELECT n, n FROM links GROUP BY n HAVING min(m) = n
        UNION SELECT root, m FROM reach JOIN links USING (n) WHERE m > root),
    roots AS (SELECT n AS m, min(root) AS root FROM reach GROUP BY n),
    touched AS (SELECT n, min(root) AS root FROM pairs JOIN roots USING (m) GROUP BY n),
    roles AS (
        SELECT *, CASE WHEN n IN (SELECT n FROM cores) THEN 'core' WHEN root IS NULL THEN 'noise' ELSE 'border' END
                  AS point_role
        FROM ranked LEFT JOIN touched USING (n))"""


DBSCAN_STOPS = f"""
WITH RECURSIVE {_dbscan_sql(350)}
SELECT naptan_id, latitude, longitude, point_role,
       CASE WHEN root IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY root NULLS LAST) - 1 END AS cluster_id
FROM roles"""

DBSCAN_RADIUS_SWEEP = " UNION ALL ".join(f"""(WITH RECURSIVE {_dbscan_sql(radius_m)}
    SELECT {radius_m} AS radius_m, count(DISTINCT root) AS cluster_count,
           count(*) FILTER (point_role = 'core') AS core_points,
           count(*) FILTER (point_role = 'border') AS border_points,
           count(*) FILTER (point_role = 'noise') AS noise_points,
           (SELECT coalesce(max(total), 0) FROM (SELECT count(*) AS total FROM roots GROUP BY root)) AS largest_core
    FROM roles)""" for radius_m in (150, 250, 350, 500))

STOP_CORE_DISTANCES = f"""
WITH {STOP_TABLES_SQL}
SELECT naptan_id, latitude, longitude, (SELECT min({distance_km_sql("a", "b")}, 4)[4] FROM points b) AS core_km FROM points a"""

_RADII = f"""{STOP_TABLES_SQL},
centres AS (
    SELECT cluster_id, count(*) AS total, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM neighbours GROUP BY cluster_id),
radii AS (
    SELECT cluster_id, avg({distance_km_sql("p", "c")}) AS radius_km
    FROM neighbours p JOIN centres c USING (cluster_id) WHERE total > 1 GROUP BY cluster_id)"""

CLUSTER_SIZES_AND_RADII = f"""
WITH {_RADII}, sizes AS (SELECT cluster_id, count(naptan_id) AS stop_count FROM labelled GROUP BY cluster_id)
SELECT cluster_id, stop_count, coalesce(total, 0) AS points, latitude, longitude, radius_km
FROM sizes LEFT JOIN centres USING (cluster_id) LEFT JOIN radii USING (cluster_id)"""

CLUSTER_RADIUS_SUMMARY = f"""
WITH {_RADII}
SELECT round(avg(radius_km), 2) AS mean_radius_km, round(max(radius_km), 2) AS max_radius_km,
       round(min(radius_km), 2) AS min_radius_km
FROM radii"""

CLUSTER_SEPARATION = f"""
WITH {_RADII},
distances AS (
    SELECT p.cluster_id, {distance_km_sql("p", "c")} AS a,
           (SELECT min({distance_km_sql("p", "o")}) FROM centres o WHERE o.cluster_id <> p.cluster_id) AS b
    FROM neighbours p JOIN centres c USING (cluster_id))
SELECT cluster_id, count(*) AS points, avg(CASE WHEN a = b THEN 0 ELSE (b - a) / greatest(a, b) END) AS mean_score,
       count(*) FILTER (b < a) AS misplaced
FROM distances GROUP BY cluster_id"""
