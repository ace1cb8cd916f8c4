"""Shared storage for intermediate results, so that they survive the loss of an executor."""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the session's checkpoint folder.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        if folder is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="stopwise-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/stopwise-{uuid.uuid4().hex}"
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the checkpointed DataFrame followed by the numeric aggregates ``metrics``, computed in the same pass."""
    observation_name = f"totals-{uuid.uuid4().hex}"
    observed = df.observe(observation_name, *metrics)
    checkpointed = checkpoint_rows(observed)
    # Read the metrics directly from the plan: an Observation waits for a listener event that a busy session may drop.
    values = observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    return checkpointed, *(values.get(index) for index in range(len(metrics)))


def materialize_as_parquet(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Like :func:`checkpoint_rows` but stored as Parquet, for feed-sized results that benefit from column pruning."""
    folder = resolve_output_folder(df.sparkSession)
    df.write.options(**parquet_options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
