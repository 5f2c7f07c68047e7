"""Input table access and helpers for combining raw trips across taxi services."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.operators.unions import union_by_name
from tripmill.sources.schemas import METERED_SERVICES, TABLE_SCHEMAS, to_ddl, trip_table

# Job inputs keyed by table name: either a `Dataset` or a plain dict of DataFrames.
Inputs = Mapping[str, DataFrame]


class Dataset(Mapping[str, DataFrame]):
    """A folder of input tables, each stored as a `<name>.parquet` file or folder.

    Tables are read with their declared schema, so no Spark job runs for schema inference.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def strip_time_prefix(trips: DataFrame) -> DataFrame:
    """Strip the `tpep_` or `lpep_` prefix from a metered service's two timestamp columns."""
    return trips.toDF(
        *(name.removeprefix("tpep_").removeprefix("lpep_") for name in trips.columns)
    )


def raw_trips(
    inputs: Inputs, taxi_types: Iterable[str] = METERED_SERVICES
) -> DataFrame:
    """Union the services' raw trips, normalizing timestamp column names and adding `taxi_type`."""
    return union_by_name(
        strip_time_prefix(inputs[trip_table(name)]).withColumn("taxi_type", lit(name))
        for name in taxi_types
    )


def count_rows_by_source_month(
    trips_by_type: Mapping[str, DataFrame],
) -> dict[tuple[str, date], int]:
    """Return the row count of each monthly file, keyed by taxi type and source month."""
    months_df = union_by_name(
        df.select(lit(name).alias("taxi_type"), "source_month")
        for name, df in trips_by_type.items()
    )
    counts = months_df.groupBy("taxi_type", "source_month").count().collect()
    return {(taxi_type, month): count for taxi_type, month, count in counts}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
