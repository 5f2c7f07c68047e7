"""Measure a query's scan cost on a layout by running it and summing its task input metrics."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmill.session import session_setting

# Parquet's vectored reads run on other threads, so Spark's input metrics miss their bytes.
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
_JOB_GROUP = "spark.jobGroup.id"


class ScanCost(NamedTuple):
    """Scan metrics. `bytes_read` counts storage reads, including footers and read-ahead buffers.

    A plain count reports every row as scanned but only needs to read the footers.
    """

    files_read: int
    rows_scanned: int
    bytes_read: int


def measure_scan_cost(query: DataFrame) -> ScanCost:
    """Run a query to completion, discard the result and return Spark's input metrics."""
    spark = query.sparkSession
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    previous_job_group = sc.getLocalProperty(_JOB_GROUP)
    sc.setLocalProperty(_JOB_GROUP, job_group)
    try:
        with session_setting(spark, _VECTORED_READS, "false"):
            query.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty(_JOB_GROUP, previous_job_group)

    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return ScanCost(
        len(query.inputFiles()),
        sum(stage.inputRecords() for stage in stages),
        sum(stage.inputBytes() for stage in stages),
    )
