"""Streaming jobs that consume the status messages published by the refresh and lookup loops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.clock import period_start
from stopwise.sources.files import PARQUET
from stopwise.sources.tables import Tables
from stopwise.streaming.base import RollupStream, StreamingJob

LOG_PREFIX = "Received message: "

_PAYLOAD_TEXT_SQL = "try_validate_utf8(string(payload))"


class MessageLog(StreamingJob):
    """Appends one log row per delivery. An invalid UTF-8 payload is kept as raw bytes, with a null ``log_line``."""

    name = "message_log"
    schema = "message_id BIGINT, payload_bytes BIGINT, log_line STRING, undecoded_payload BINARY"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        log_entries = source.selectExpr(
            "message_id",
            "bigint(octet_length(payload)) AS payload_bytes",
            f"concat('{LOG_PREFIX}', {_PAYLOAD_TEXT_SQL}) AS log_line",
            f"IF({_PAYLOAD_TEXT_SQL} IS NULL, binary(payload), NULL) AS undecoded_payload",
        )
        return log_entries.writeStream.format("parquet").option("path", self.root)

    def result(self) -> DataFrame:
        return PARQUET.read(self.spark, self.schema, [self.root])


class MessageRates(RollupStream):
    """Counts deliveries and distinct messages per topic and minute."""

    name = "message_rates"
    fact_schema = "topic STRING, minute_start TIMESTAMP_NTZ, message_id BIGINT, size BIGINT, is_text BOOLEAN"
    result_schema = (
        "topic STRING, minute_start TIMESTAMP_NTZ, deliveries BIGINT, messages BIGINT, payload_bytes BIGINT, "
        "undecodable BIGINT"
    )
    fact_time = result_time = "minute_start"

    def to_facts(self, source: DataFrame) -> DataFrame:
        return source.select(
            "topic",
            period_start("published_at", 1).alias("minute_start"),
            "message_id",
            expr("coalesce(octet_length(payload), 0L) AS size"),
            expr(f"{_PAYLOAD_TEXT_SQL} IS NOT NULL AS is_text"),
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy("topic", "minute_start").agg(
            expr("sum(copies) AS deliveries"),
            expr("count(*) AS messages"),
            expr("sum(size) AS payload_bytes"),
            expr("count_if(NOT is_text) AS undecodable"),
        )


def message_log_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Read the message subscription as a stream and log one line for each delivery."""
    messages = Tables(spark, tables_dir).stream("run_messages")
    return MessageLog(spark, output).run(messages, live).drop("undecoded_payload")


def message_rates_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Monitor the per-minute message rates of the refresh and lookup loops, deduplicating redeliveries."""
    return MessageRates(spark, output).run(
        Tables(spark, tables_dir).stream("run_messages"), live
    )
