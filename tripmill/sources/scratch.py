"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.sizing import even_writer
from tripmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"tripmill-{label}"
    )


def stash(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    This truncates lineage like a checkpoint, and also gives downstream queries column pruning and
    accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stash')}/rows"
    even_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
