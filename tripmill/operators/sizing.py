"""Helpers for balancing task sizes regardless of input size and compression."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

# Default Parquet row group size. A row group is the smallest file split a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MAX_ROWS_PER_FILE = 2_000_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (file-based for stored data) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_in_memory_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size from the JSON-serialized row length. Triggers a full scan."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores before expensive parsing.

    Text compresses so well that a single row group can take minutes to parse. Inputs with at
    least one row group per core are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_size_bytes(rows) < parallelism * ROW_GROUP_BYTES
        else rows
    )


def even_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that caps the number of records per output file.

    Spark assigns files to tasks by byte size. Duplicate rows compress to almost nothing, so
    without a cap a single downstream task could read a billion of them. A limit configured on
    the session takes precedence.
    """
    session_limit = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    return rows.write.option("maxRecordsPerFile", session_limit or MAX_ROWS_PER_FILE)
