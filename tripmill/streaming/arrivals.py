"""Streaming file sources and exactly-once micro-batch writes to a target table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.operators.incremental import compact
from tripmill.sources.datasets import Dataset
from tripmill.sources.schemas import TABLE_SCHEMAS, to_ddl
from tripmill.sources.tables import TableMetadata, Table


class Arrivals(Dataset):
    """A dataset that reads each table's folder as a streaming file source."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(
            **self.options
        )
        return reader.parquet(self.path(name))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target table, and the function that applies each micro-batch.

    Spark may replay the last batch after a restart. `apply` must therefore commit the metadata it
    receives atomically with its table changes; batches already recorded there are skipped.
    """

    rows: DataFrame
    table: Table
    apply: Callable[[DataFrame, TableMetadata], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running at an interval such as '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.foreachBatch(self._apply_once).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.table.path}/_checkpoint"
        ).start()

    def drain(self) -> None:
        """Process all new data since the last run, creating the table even if there is none."""
        self.start().awaitTermination()
        if not self.table.exists():
            self.apply(
                self.table.spark.createDataFrame([], self.rows.schema).filter("false"),
                {},
            )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Track batch IDs per query: a new checkpoint resets them and also generates a new query ID.
        query_id = self.table.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch_of_{query_id}"
        if batch_id > self.table.notes().get(last_batch_key, -1):
            self.apply(batch_df, {last_batch_key: batch_id})
            compact(self.table)
