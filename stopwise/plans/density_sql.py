"""The exact density queries in DuckDB SQL, over views named after the input tables."""

from stopwise.plans.shared_sql import (
    LATEST_PUBLISHED_SQL,
    PLACED_SQL,
    PULLS_SQL,
    STOP_TABLES_SQL,
    density,
    enriched_sql,
    local,
    seconds,
)

DENSITY_DASHBOARD_JOB = f"""
WITH {LATEST_PUBLISHED_SQL}, {density("latest")}
SELECT * EXCLUDE (pulled_at), strftime({local("pulled_at")}, '%Y-%m-%d %H:%M:%S') AS last_updated FROM density"""

DENSITY_HISTORY = f"WITH {density('arrivals')} SELECT * FROM density"

DENSITY_ALL_HORIZONS = f"""
WITH {enriched_sql("arrivals")},
counts AS (
    SELECT pulled_at, minutes::INTEGER AS horizon_minutes, cluster_id, count(DISTINCT vehicle_id) AS buses_approaching
    FROM enriched JOIN range(1, 21) horizons(minutes) ON time_to_station <= 60 * minutes GROUP BY ALL)
SELECT *, coalesce((buses_approaching - min(buses_approaching) OVER w)
                   / nullif(max(buses_approaching) OVER w - min(buses_approaching) OVER w, 0), 0) AS density_norm
FROM counts WINDOW w AS (PARTITION BY pulled_at, horizon_minutes)"""

BUSIEST_CLUSTERS = f"""
WITH {density("arrivals", 60_000)}
SELECT pulled_at,
       (row_number() OVER (PARTITION BY pulled_at ORDER BY buses_approaching DESC, cluster_id))::INTEGER AS rank_no,
       cluster_id, buses_approaching, latitude, longitude
FROM density QUALIFY rank_no <= 5"""

DENSITY_MARKERS = f"""
WITH {density("arrivals")}
SELECT pulled_at, cluster_id, [longitude, latitude] AS lon_lat, 30 * buses_approaching AS radius,
       20 + 980 * density_norm AS bubble_size, buses_approaching::VARCHAR AS label,
       buses_approaching || ' buses approaching this area' AS tooltip
FROM density"""

DENSITY_BY_LINE = f"""
WITH {PLACED_SQL},
lines AS (
    SELECT pulled_at, cluster_id, line_id, count(DISTINCT vehicle_id) AS buses, min(time_to_station) AS soonest_seconds
    FROM approaching GROUP BY ALL)
SELECT lines.*, bus_counts.buses AS cluster_buses FROM lines JOIN bus_counts USING (pulled_at, cluster_id)"""

DENSITY_CHANGES = f"""
WITH {PLACED_SQL}, {PULLS_SQL},
present AS (SELECT DISTINCT pulled_at, cluster_id, vehicle_id, true AS is_here FROM approaching),
carried AS (
    SELECT next_at AS pulled_at, cluster_id, vehicle_id, true AS was_here FROM present JOIN pulls USING (pulled_at)),
compared AS (SELECT * FROM present FULL JOIN carried USING (pulled_at, cluster_id, vehicle_id))
SELECT pulled_at, cluster_id, previous_at, count(was_here) AS buses_before, count(is_here) AS buses_now,
       count(*) FILTER (was_here IS NULL) AS entered, count(*) FILTER (is_here IS NULL) AS departed
FROM compared JOIN pulls USING (pulled_at) WHERE previous_at IS NOT NULL GROUP BY ALL"""

DENSITY_HOURLY_PROFILE = f"""
WITH {PLACED_SQL},
frame AS (
    SELECT cluster_id, unnest((SELECT list(DISTINCT pulled_at) FROM arrivals)) AS pulled_at
    FROM (SELECT DISTINCT cluster_id FROM labelled)),
series AS (
    SELECT cluster_id, pulled_at, hour({local("pulled_at")})::INTEGER AS local_hour, coalesce(buses, 0) AS total
    FROM frame LEFT JOIN bus_counts USING (pulled_at, cluster_id))
SELECT cluster_id, local_hour, count(*) AS snapshots, avg(total) AS mean_buses, max(total) AS peak_buses,
       first(pulled_at ORDER BY total DESC, pulled_at) AS peak_at
FROM series GROUP BY cluster_id, local_hour"""

DENSITY_MAP_TILES = f"""
WITH {STOP_TABLES_SQL},
zoomed AS (SELECT *, radians(latitude) AS phi, unnest([10, 12, 14]) AS zoom FROM points WHERE abs(latitude) <= 85),
tiles AS (
    SELECT naptan_id, zoom, least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::BIGINT AS tile_x,
           least(floor(2 ** zoom * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2), 2 ** zoom - 1)::BIGINT AS tile_y
    FROM zoomed)
SELECT pulled_at, zoom, tile_x, tile_y, count(DISTINCT vehicle_id) AS buses, count(DISTINCT naptan_id) AS stop_count
FROM arrivals JOIN tiles USING (naptan_id) WHERE vehicle_id IS NOT NULL AND time_to_station <= 600 GROUP BY ALL"""

CLUSTER_FLOWS = f"""
WITH {PLACED_SQL},
places AS (
    SELECT vehicle_id, pulled_at, first(cluster_id ORDER BY time_to_station, cluster_id) AS to_cluster
    FROM placed WHERE vehicle_id <> '' AND time_to_station >= 0 GROUP BY vehicle_id, pulled_at),
steps AS (
    SELECT *, lag(to_cluster) OVER w AS from_cluster, lag(pulled_at) OVER w AS previous_at
    FROM places WINDOW w AS (PARTITION BY vehicle_id ORDER BY pulled_at))
SELECT from_cluster, to_cluster, count(*) AS moves, count(DISTINCT vehicle_id) AS vehicles
FROM steps WHERE from_cluster <> to_cluster AND {seconds("previous_at", "pulled_at")} <= 300 GROUP BY ALL"""
