"""Load tables into a relational database over JDBC."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tripmill.session import is_single_process
from tripmill.sources import files
from tripmill.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.tripmill.database.url"
MAX_LOAD_ATTEMPTS = 2


class LoadResult(NamedTuple):
    target_table: str
    source_rows: int
    database_rows: int
    counts_match: bool


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds the user, password and other JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(self, table_or_query: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table_or_query, properties=dict(self.properties)
        )

    def count(self, table: str) -> int:
        """Return the table's row count, pushing the count down to the database."""
        return int(self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0])

    def replace_table(self, table: str, df: DataFrame) -> LoadResult:
        """Overwrite a table and reconcile its row count with the source, reporting any mismatch.

        Tasks write in parallel, one transaction each. A task that fails just after committing is
        rerun and inserts duplicate rows, so the load is retried once if the counts differ.
        """
        expected_count = df.count()
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.jdbc(
                self.url, table, mode="overwrite", properties=dict(self.properties)
            )
            actual_count = self.count(table)
            if actual_count == expected_count:
                break
            log.warning(
                "%s has %d rows where the source has %d",
                table,
                actual_count,
                expected_count,
            )
        return LoadResult(
            table, expected_count, actual_count, actual_count == expected_count
        )


def get_default_database(spark: SparkSession) -> Database:
    """Return the database configured for the session, falling back to a new embedded one.

    Spark's bundled Derby runs inside the driver JVM and is not accessible to other processes,
    so the fallback is only available in local mode.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    scratch_uri = urlparse(
        files.qualify_path(spark, create_scratch_folder(spark, "database"))
    )
    if not is_single_process(spark) or scratch_uri.scheme != "file":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{scratch_uri.path}/trips;create=true")
