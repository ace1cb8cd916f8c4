"""Shared DuckDB SQL fragments, written for readability rather than performance."""


def distance_km_sql(left_alias: str, right_alias: str) -> str:
    """Build the haversine distance in km between two table aliases with latitude and longitude columns."""
    return f"""(2 * 6371.0088e0 * asin(sqrt(least(1,
        pow(sin(radians({right_alias}.latitude - {left_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
          * pow(sin(radians({right_alias}.longitude - {left_alias}.longitude) / 2), 2)))))"""


def local(timestamp: str) -> str:
    """Build an expression that converts a UTC timestamp to local time, truncated to the second."""
    return (
        f"timezone('Europe/London', timezone('UTC', date_trunc('second', {timestamp})))"
    )


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def nearest_neighbour_sql(point_alias: str) -> str:
    """Build a subquery that selects the row of ``neighbours`` nearest to ``point_alias``."""
    return f"""(SELECT n.naptan_id AS nearest_stop, n.cluster_id, {distance_km_sql(point_alias, "n")} AS distance_km
        FROM neighbours n ORDER BY distance_km, n.naptan_id NULLS LAST, n.cluster_id LIMIT 1)"""


VALID_POSITION_SQL = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"

STOP_TABLES_SQL = f"""
catalogue AS (SELECT naptan_id, common_name, latitude, longitud AS longitude, added_at FROM stops),
points AS (SELECT * FROM catalogue WHERE {VALID_POSITION_SQL}),
labelled AS (
    SELECT naptan_id, common_name, latitude, longitud AS longitude, cluster_agglomerative AS cluster_id
    FROM clustered_stops WHERE cluster_agglomerative IS NOT NULL),
neighbours AS (SELECT * FROM labelled WHERE {VALID_POSITION_SQL})"""

PLACED_SQL = f"""{STOP_TABLES_SQL},
placed AS (SELECT * FROM arrivals JOIN (SELECT DISTINCT naptan_id, cluster_id FROM labelled) USING (naptan_id)),
approaching AS (SELECT * FROM placed WHERE vehicle_id IS NOT NULL AND time_to_station <= 600),
bus_counts AS (SELECT pulled_at, cluster_id, count(DISTINCT vehicle_id) AS buses FROM approaching GROUP BY ALL)"""

PULLS_SQL = """
pulls AS (
    SELECT pulled_at, row_number() OVER w AS pull_no, lag(pulled_at) OVER w AS previous_at,
           lead(pulled_at) OVER w AS next_at
    FROM (SELECT DISTINCT pulled_at FROM arrivals) WINDOW w AS (ORDER BY pulled_at))"""

SIGHTINGS_SQL = """
traceable AS (SELECT * FROM arrivals WHERE time_to_station IS NOT NULL AND vehicle_id <> '' AND naptan_id <> 'null'),
sightings AS (SELECT pulled_at, vehicle_id, naptan_id, min(time_to_station) AS due FROM traceable GROUP BY ALL)"""

LATEST_PUBLISHED_SQL = """
latest AS (
    SELECT * FROM arrivals WHERE pulled_at = (
        SELECT max(pulled_at) FROM arrivals
        WHERE pulled_at IN (SELECT pulled_at FROM snapshot_runs WHERE outcome = 'published')))"""

PREDICTIONS_SQL = """
pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
                   THEN json_extract(body, '$[*]') END END AS items
    FROM feed_responses WHERE http_status = 200),
elements AS (SELECT response_id, pulled_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM pages),
predictions AS (
    SELECT response_id, item_no::INTEGER AS item_no, pulled_at, item ->> 'vehicleId' AS vehicle_id,
           item ->> 'naptanId' AS naptan_id, item ->> 'lineId' AS line_id,
           TRY_CAST(item ->> 'timestamp' AS TIMESTAMP) AS feed_ts,
           TRY_CAST(item ->> 'timeToStation' AS BIGINT) AS time_to_station, item ->> 'stationName' AS station_name
    FROM elements WHERE json_type(item) = 'OBJECT')"""

LOOKUP_RESPONSES_SQL = """
bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
                   THEN body END END AS stop
    FROM stop_responses),
answers AS (
    SELECT response_id, fetched_at, naptan_id, http_status, stop IS NOT NULL AS is_good,
           stop ->> 'commonName' AS common_name, TRY_CAST(stop ->> 'lat' AS DOUBLE) AS latitude,
           TRY_CAST(stop ->> 'lon' AS DOUBLE) AS longitude,
           response_id = max(response_id) OVER (PARTITION BY naptan_id) AS is_current
    FROM bodies)"""

BACKLOG_SQL = """
backlog AS (
    SELECT naptan_id, (SELECT count(*) FROM lookup_failures f WHERE f.naptan_id = ids.naptan_id) AS earlier_failures
    FROM (SELECT naptan_id FROM arrivals WHERE naptan_id <> 'null' EXCEPT SELECT naptan_id FROM stops) ids)"""


def enriched_sql(source_table: str) -> str:
    """Build the ``enriched`` CTE: join arrivals to clusters, backfill the unmatched rows, and union the two sets."""
    return f"""{STOP_TABLES_SQL},
    joined AS (
        SELECT a.pulled_at, a.vehicle_id, a.naptan_id, a.line_id, a.feed_ts, a.time_to_station,
               c.latitude, c.longitude, c.cluster_id
        FROM {source_table} a LEFT JOIN labelled c ON a.naptan_id = c.naptan_id),
    unmatched AS (
        SELECT * EXCLUDE (latitude, longitude, cluster_id) FROM joined
        WHERE cluster_id IS NULL AND naptan_id <> 'null'),
    recovered AS (
        SELECT p.naptan_id, p.latitude, p.longitude, near.cluster_id
        FROM (SELECT * FROM points WHERE naptan_id IN (SELECT naptan_id FROM unmatched)) p,
             LATERAL {nearest_neighbour_sql("p")} near),
    enriched AS (
        SELECT *, {local("pulled_at")} AS pull_time FROM (
            SELECT * FROM joined WHERE cluster_id IS NOT NULL
            UNION ALL SELECT * FROM unmatched JOIN recovered USING (naptan_id)))"""


def density(source_table: str, horizon_seconds: int = 600) -> str:
    """Build the ``density`` CTE: the map table for every snapshot in ``source_table``."""
    return f"""{enriched_sql(source_table)},
    counts AS (
        SELECT pulled_at, cluster_id, count(DISTINCT vehicle_id) AS buses_approaching
        FROM enriched WHERE time_to_station <= {horizon_seconds} GROUP BY ALL),
    centres AS (
        SELECT pulled_at, cluster_id, avg(latitude) AS latitude, avg(longitude) AS longitude
        FROM enriched GROUP BY ALL),
    scaled AS (
        SELECT *, coalesce((buses_approaching - min(buses_approaching) OVER w)
                           / nullif(max(buses_approaching) OVER w - min(buses_approaching) OVER w, 0), 0)
                  AS density_norm
        FROM counts JOIN centres USING (pulled_at, cluster_id) WINDOW w AS (PARTITION BY pulled_at)),
    density AS (
        SELECT * EXCLUDE (t), (CASE WHEN density_norm < 0.5
            THEN [floor(128 * t), floor(128 * t), floor(255 * (1 - t) + 128 * t), 180]
            ELSE [floor(128 * (1 - t) + 255 * t), floor(128 * (1 - t)), floor(128 * (1 - t)), 180]
            END)::INTEGER[] AS color
        FROM (SELECT *, CASE WHEN density_norm < 0.5 THEN 2 * density_norm ELSE 2 * density_norm - 1 END AS t
              FROM scaled))"""
