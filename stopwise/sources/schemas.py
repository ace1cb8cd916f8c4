"""Table schemas. Timestamps are time-zone-naive UTC, except ``pull_time``, which is local wall-clock time."""

INPUT_TABLE_SCHEMAS = {
    "arrivals": (
        "pulled_at TIMESTAMP_NTZ, vehicle_id STRING, naptan_id STRING, line_id STRING, feed_ts TIMESTAMP_NTZ, "
        "time_to_station BIGINT, station_name STRING"
    ),
    "feed_responses": (
        "response_id BIGINT, pulled_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "snapshot_runs": "run_id BIGINT, pulled_at TIMESTAMP_NTZ, outcome STRING, finished_at TIMESTAMP_NTZ",
    "stops": "naptan_id STRING, common_name STRING, latitude DOUBLE, longitud DOUBLE, added_at TIMESTAMP_NTZ",
    "clustered_stops": (
        "naptan_id STRING, common_name STRING, latitude DOUBLE, longitud DOUBLE, cluster_agglomerative BIGINT"
    ),
    "stop_files": "file_id BIGINT, file_path STRING, modified_at TIMESTAMP_NTZ, csv_text STRING",
    "stop_responses": "response_id BIGINT, naptan_id STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING",
    "bulk_responses": "request_id BIGINT, naptan_ids STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING",
    "lookup_failures": "naptan_id STRING, failed_at TIMESTAMP_NTZ, http_status INT",
    "probe_points": "point_id BIGINT, latitude DOUBLE, longitude DOUBLE",
    "run_messages": "message_id BIGINT, topic STRING, published_at TIMESTAMP_NTZ, payload BINARY",
}
INPUT_TABLE_SCHEMAS |= {
    "later_arrivals": INPUT_TABLE_SCHEMAS["arrivals"],
    "later_stops": INPUT_TABLE_SCHEMAS["stops"],
}

# Maps source column names to the standard names applied on read.
COLUMN_RENAMES = {"longitud": "longitude", "cluster_agglomerative": "cluster_id"}

STOP_COLUMNS = ["naptan_id", "common_name", "latitude", "longitude"]
STOP_SCHEMA = "naptan_id STRING, common_name STRING, latitude DOUBLE, longitude DOUBLE"
CLUSTERED_STOP_SCHEMA = f"{STOP_SCHEMA}, cluster_id BIGINT"

ENRICHED_SCHEMA = (
    "pulled_at TIMESTAMP_NTZ, vehicle_id STRING, naptan_id STRING, line_id STRING, feed_ts TIMESTAMP_NTZ, "
    "time_to_station BIGINT, latitude DOUBLE, longitude DOUBLE, cluster_id BIGINT, pull_time TIMESTAMP_NTZ"
)
COMPACT_ENRICHED_SCHEMA = (
    "vehicle_id STRING, naptan_id STRING, time_to_station BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "cluster_id BIGINT, pull_time TIMESTAMP_NTZ"
)
DENSITY_SCHEMA = (
    "pulled_at TIMESTAMP_NTZ, cluster_id BIGINT, buses_approaching BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "density_norm DOUBLE, color ARRAY<INT>"
)
