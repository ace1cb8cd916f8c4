"""SparkSession factory with the configuration the jobs are tuned for. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # One interchange can account for a third of the feed, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed tables compress 10x or more, so even a file of a few megabytes is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Landed files hold only a few snapshots each, so concurrent writers avoid a sort when partitioning by snapshot.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.checkpoint.compress": "true",
    # Let Spark delete a batch's checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch uses the same few hundred generated classes, which the default cache size would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stopwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults; set the master there or via spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONFIG, **(settings or {})})
        .getOrCreate()
    )
