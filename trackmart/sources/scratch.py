"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trackmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trackmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}_{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for results that are read repeatedly."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationStore:
    """Materializes the state of an iterative job as Parquet after each step.

    Unlike a checkpoint, a table read back has accurate size statistics, so the planner's estimates
    do not compound across steps. Each step's directory is deleted once the next one is written.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._steps = 0

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Write and return the next state. The previously returned state becomes unreadable."""
        self._steps += 1
        path = f"{self._folder}/step_{self._steps}"
        state_df.write.parquet(path)
        if self._steps > 1:
            files.remove_working_folder(
                self._spark, f"{self._folder}/step_{self._steps - 1}"
            )
        return self._spark.read.schema(state_df.schema).parquet(path)
