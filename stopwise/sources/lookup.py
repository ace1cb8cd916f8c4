"""Query the stop lookup service, replay its landed responses, and parse the results."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when

from stopwise.functions.parsing import parse_json_object, parse_json_array, number

# Takes distinct ``naptan_id`` values and returns at most one (naptan_id, http_status, body) row for each. For a bulk
# service, each value is a comma-separated list of ids.
Lookup = Callable[[DataFrame], DataFrame]
# Takes a URL and returns the HTTP status and response body.
Transport = Callable[[str], tuple[int | None, str | None]]

# The service's JSON fields for a stop's name and coordinates, and its rate limit of 6 requests per 5 seconds.
STOP_FIELDS = ("commonName", "lat", "lon")
SECONDS_PER_REQUEST = 5 / 6

_TIMEOUT_SECONDS = 30


def get_latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return the latest ``response_id`` for each ``naptan_id``."""
    return responses.groupBy("naptan_id").agg(F.max("response_id").alias("response_id"))


def landed_lookup(responses: DataFrame) -> Lookup:
    """Build a lookup that replays the latest landed response for each id."""

    def lookup(ids: DataFrame) -> DataFrame:
        latest_ids = (
            get_latest_response_ids(responses)
            .join(ids, "naptan_id", "left_semi")
            .select("response_id")
        )
        return responses.join(latest_ids, "response_id", "left_semi").select(
            "naptan_id", "http_status", "body"
        )

    return lookup


def landed_bulk_lookup(responses: DataFrame) -> Lookup:
    """Build a bulk lookup that assembles JSON arrays from the latest landed response for each id.

    An id without a valid response yields a null element, and a server error for any id fails the whole request.
    """

    def lookup(requests: DataFrame) -> DataFrame:
        requested_ids = requests.selectExpr(
            "naptan_id AS request", "posexplode(split(naptan_id, ',')) AS (place, id)"
        )
        replayed = landed_lookup(responses)(
            requested_ids.selectExpr("id AS naptan_id").distinct()
        )
        is_valid = (col("http_status") == 200) & parse_json_object(
            "body", STOP_FIELDS
        ).isNotNull()
        elements = replayed.withColumn(
            "body", when(is_valid, col("body"))
        ).withColumnRenamed("naptan_id", "id")
        joined_bodies_sql = "array_join(sort_array(collect_list(struct(place, body))).body, ',', 'null')"
        return (
            requested_ids.join(elements, "id", "left")
            .groupBy(col("request").alias("naptan_id"))
            .agg(
                expr(
                    "IF(max(http_status) >= 500, max(http_status), 200) AS http_status"
                ),
                expr(f"'[' || {joined_bodies_sql} || ']' AS body"),
            )
        )

    return lookup


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return the status and body. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None


def http_lookup(
    url_template: str,
    transport: Transport = http_get,
    seconds_per_request: float = SECONDS_PER_REQUEST,
    connections: int = 2,
) -> Lookup:
    """Build a lookup that calls a live service from the executors, substituting ``{id}`` in ``url_template``.

    The rate limit is split evenly across ``connections`` tasks. Each sleeps before every request, including the first,
    so neither failures nor task retries can exceed the limit. A request that gets no response has a null status.
    """

    def fetch_stop(naptan_id: str) -> tuple[str, int | None, str | None]:
        time.sleep(seconds_per_request * connections)
        try:
            return naptan_id, *transport(
                url_template.format(id=urllib.parse.quote(naptan_id, safe=""))
            )
        except (OSError, HTTPException):
            return naptan_id, None, None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(
                map(fetch_stop, pdf["naptan_id"]),
                columns=["naptan_id", "http_status", "body"],
                dtype=object,
            )

    def lookup(ids: DataFrame) -> DataFrame:
        partitioned_ids = ids.select("naptan_id").repartition(connections, "naptan_id")
        return partitioned_ids.mapInPandas(
            fetch_partition, "naptan_id STRING, http_status INT, body STRING"
        )

    return lookup


def stop_fields(struct_name: str) -> list[Column]:
    """Return the catalogue columns extracted from a parsed stop struct."""
    return [
        expr(f"{struct_name}.commonName AS common_name"),
        number(f"{struct_name}.lat").alias("latitude"),
        number(f"{struct_name}.lon").alias("longitude"),
    ]


def parse_lookup_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with ``is_good``, ``common_name``, ``latitude`` and ``longitude``.

    ``is_good`` is true if the status is 200 and the body is a valid JSON object. The requested id is kept, because
    the body may describe a parent station with a different id.
    """
    other_columns = [name for name in responses.columns if name != "body"]
    stop = when(col("http_status") == 200, parse_json_object("body", STOP_FIELDS))
    # The generator blocks predicate pushdown, so the body is parsed only once regardless of downstream filters.
    parsed = responses.select(*other_columns, explode(array(stop)).alias("stop"))
    return parsed.select(
        *other_columns, expr("stop IS NOT NULL AS is_good"), *stop_fields("stop")
    )


def parse_bulk_responses(responses: DataFrame) -> DataFrame:
    """Replace each bulk response body with its parsed ``items`` and an ``is_accepted`` flag.

    Elements are matched to ids only by position, so the whole response is rejected if the lengths differ.
    """
    items = when(col("http_status") == 200, parse_json_array("body", STOP_FIELDS))
    parsed = responses.withColumn("items", items).drop("body")
    return parsed.withColumn(
        "is_accepted", expr("array_size(items) <=> array_size(split(naptan_ids, ','))")
    )


def explode_bulk_stops(parsed: DataFrame) -> DataFrame:
    """Explode accepted bulk responses into one row per stop, keyed by the id requested at the same position."""
    exploded = parsed.where("is_accepted").selectExpr(
        "request_id",
        "split(naptan_ids, ',') AS ids",
        "posexplode(items) AS (place, stop)",
    )
    return exploded.where("stop IS NOT NULL").select(
        "request_id",
        expr("place + 1 AS item_no"),
        expr("ids[place] AS naptan_id"),
        *stop_fields("stop"),
    )
