"""Parse raw arrivals feed responses into typed predictions."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    posexplode_outer,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from stopwise.functions.clock import parse_iso_time, to_micros
from stopwise.functions.parsing import parse_json_array, parse_integer
from stopwise.operators.sizing import target_parallelism
from stopwise.sources.files import Location, empty_dataframe
from stopwise.sources.schemas import INPUT_TABLE_SCHEMAS
from stopwise.sources.workspace import checkpoint_with_metrics

# JSON field names of a prediction in the feed.
FEED_FIELDS = (
    "vehicleId",
    "naptanId",
    "lineId",
    "timestamp",
    "timeToStation",
    "stationName",
)
# Pulls with more than MAX_LOOSE_PAGES pages are bundled into files of about BUNDLE_BYTES to limit per-file overhead.
MAX_LOOSE_PAGES, BUNDLE_BYTES = 100, 2 << 20

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"
# Also match part files, because Spark's text writer generates its own file names.
_PAGE_FILE_GLOB = "{*.json,part-*.txt}"
_BUNDLES_PER_TASK = 16
_BODIES_SQL = """IF(_metadata.file_path RLIKE 'snapshot_id=[^/]+/pages=bundled/[^/]+$',
                from_json(value, 'bodies ARRAY<STRING>', map('maxStringLen', '2147483647')).bodies,
                array(value))"""


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse each body into ``items``, which is null unless the status is 200 and the body is a valid JSON array."""
    return responses.withColumn(
        "items", when(col("http_status") == 200, parse_json_array("body", FEED_FIELDS))
    )


def with_verdicts(parsed: DataFrame) -> DataFrame:
    """Add a ``predictions`` count and a ``verdict`` (failed, malformed, empty or ok) to each parsed response."""
    with_counts = parsed.withColumn(
        "predictions",
        expr(
            "bigint(coalesce(array_size(filter(items, item -> item IS NOT NULL)), 0))"
        ),
    )
    verdict = expr("""CASE WHEN NOT http_status <=> 200 THEN 'failed'
                WHEN items IS NULL THEN 'malformed'
                WHEN predictions = 0 THEN 'empty'
                ELSE 'ok' END""")
    return with_counts.withColumn("verdict", verdict)


def explode_predictions(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one typed row per prediction. Missing or unparsable values become null."""
    # posexplode_outer stops Spark from inferring a filter on the array, which would parse every body twice.
    items = parsed.select(
        "response_id", "pulled_at", posexplode_outer("items").alias("place", "item")
    )
    return items.where("item IS NOT NULL").select(
        "response_id",
        expr("place + 1 AS item_no"),
        "pulled_at",
        expr("item.vehicleId AS vehicle_id"),
        expr("item.naptanId AS naptan_id"),
        expr("item.lineId AS line_id"),
        parse_iso_time("item.timestamp").alias("feed_ts"),
        parse_integer("item.timeToStation").alias("time_to_station"),
        expr("item.stationName AS station_name"),
    )


def parse_predictions(responses: DataFrame) -> DataFrame:
    """Parse raw responses into predictions. Failed and malformed responses are dropped, even if partly valid."""
    return explode_predictions(parse_bodies(responses.where("http_status = 200")))


@dataclass(frozen=True)
class FeedFolder:
    """Pages of the feed as files ``snapshot_id=<UTC epoch seconds>/<page>.json``, each of which is one JSON array.

    The seconds have a fraction only if the pull has one, and then without trailing zeros. Many pages can share
    a file in the pull's subfolder ``pages=bundled``, which is a JSON object that lists their texts as ``bodies``.
    """

    spark: SparkSession
    folder: str

    def _read(
        self, reader: DataFrameReader | DataStreamReader, snapshot_id: str
    ) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/snapshot_id={snapshot_id}"
        pages = reader.text(
            path,
            wholetext=True,
            pathGlobFilter=_PAGE_FILE_GLOB,
            recursiveFileLookup=True,
        )
        seconds_sql = r"CAST(regexp_extract(_metadata.file_path, r'snapshot_id=(-?[\d.]+)/', 1) AS DECIMAL(18, 6))"
        bodies = pages.selectExpr(
            f"xxhash64({seconds_sql}, _metadata.file_name) AS file_id",
            f"{_EPOCH_SQL} + make_dt_interval(0, 0, 0, {seconds_sql}) AS pulled_at",
            f"{_EPOCH_SQL} + unix_millis(_metadata.file_modification_time) * INTERVAL '0.001' SECOND AS received_at",
            f"posexplode_outer({_BODIES_SQL}) AS (place, body)",
        )
        response_id_sql = (
            "IF(place > 0, xxhash64(file_id, place), file_id) AS response_id"
        )
        return bodies.selectExpr(
            response_id_sql, "pulled_at", "received_at", "200 AS http_status", "body"
        )

    def responses(self) -> DataFrame:
        """Read all pages as feed responses, using the file modification time as ``received_at``."""
        return self._read(self.spark.read, "*")

    def stream(self) -> DataFrame:
        """Stream pages as feed responses as their files land."""
        return self._read(self.spark.readStream, "*")

    def pull(self, pulled_at: datetime) -> DataFrame:
        """Read the pages of a single pull without listing the other partitions."""
        snapshot_id = f"{Decimal(to_micros(pulled_at)).scaleb(-6).normalize():f}"
        if not Location(
            self.spark, f"{self.folder}/snapshot_id={snapshot_id}"
        ).exists():
            return empty_dataframe(self.spark, INPUT_TABLE_SCHEMAS["feed_responses"])
        return self._read(self.spark.read, snapshot_id)

    def land(self, responses: DataFrame) -> None:
        """Write every HTTP 200 response body, valid or not, partitioned by pull. The folder must not exist yet."""
        seconds_sql = f"string(CAST(pulled_at - {_EPOCH_SQL} AS DECIMAL(18, 6)))"
        pages = responses.where("http_status = 200 AND body IS NOT NULL")
        pages = pages.withColumn(
            "snapshot_id", expr(rf"regexp_replace({seconds_sql}, r'\.?0{{1,6}}$', '')")
        )
        agg_sql = f"IF(count(*) > {MAX_LOOSE_PAGES}, ceil(sum(octet_length(body) + 1) / {BUNDLE_BYTES}), 0) AS bundles"
        metrics = expr("count_if(bundles = 0)"), F.sum("bundles")
        pulls, n_unbundled, n_bundles = checkpoint_with_metrics(
            pages.groupBy("snapshot_id").agg(expr(agg_sql)), *metrics
        )
        # Safe to broadcast: there is only one row per pull.
        pages = pages.join(broadcast(pulls), "snapshot_id")
        mode = "error"
        if n_bundles:
            keys = ["snapshot_id", "bundle"]
            n_tasks = max(
                n_bundles // _BUNDLES_PER_TASK, target_parallelism(self.spark)
            )
            bucketed = pages.where("bundles > 0").withColumn(
                "bundle", expr("pmod(xxhash64(response_id), bundles)")
            )
            files = (
                bucketed.repartition(n_tasks, *keys)
                .groupBy(*keys)
                .agg(collect_list("body").alias("bodies"))
            )
            files = files.selectExpr("bodies", "snapshot_id", "'bundled' AS pages")
            files.write.option("maxRecordsPerFile", 1).partitionBy(
                "snapshot_id", "pages"
            ).json(self.folder)
            mode = "append"
        if n_unbundled or not n_bundles:
            files = (
                pages.where("bundles = 0")
                .select("body", "snapshot_id")
                .hint("rebalance")
            )
            files.write.mode(mode).option("maxRecordsPerFile", 1).partitionBy(
                "snapshot_id"
            ).text(self.folder)
