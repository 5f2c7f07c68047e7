"""Convert monthly CSV files to Parquet using one pinned schema per service.

Schema inference reads every file twice and gives different results when a month has malformed
values. It therefore runs once, on a sample month, and later runs reuse the saved schema.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod
from pyspark.sql.types import StructType

from tripmill.functions.parsing import parse_or_null
from tripmill.plans.ingest.landing import list_landed_months, month_from_path
from tripmill.plans.ingest.months import (
    Month,
    MonthStore,
    Plan,
    months_to_write,
    log_missing_months,
)
from tripmill.session import run_concurrently
from tripmill.sources import files
from tripmill.sources.csv_files import infer_schema, read_fields
from tripmill.sources.schemas import SERVICE_SCHEMAS, to_ddl
from tripmill.sources.tables import Contents

log = logging.getLogger(__name__)

FILES_PER_MONTH = 10


def convert_months(
    landing_root: str,
    store: MonthStore,
    selected: Sequence[Month],
    sample_month: date,
    files_per_month: int = FILES_PER_MONTH,
    force: bool = False,
) -> Plan:
    """Convert the selected months to Parquet. Missing months are logged and skipped.

    Fields are mapped to the pinned schema by position. A value that fails to parse becomes null,
    and the rest of its row is kept.
    """
    spark = store.spark
    folders = list_landed_months(spark, landing_root)
    plan = store.plan(selected, folders, force)
    pending = months_to_write(plan)
    log_missing_months(plan)

    def convert_service(taxi_type: str) -> None:
        schema_path = f"{store.root}/schemas/{taxi_type}.json"
        schema = load_or_pin_schema(
            spark, taxi_type, schema_path, folders.get((taxi_type, sample_month))
        )
        month_folders = {
            month: folders[taxi_type, month] for month in pending.get(taxi_type, [])
        }
        table = store.table(taxi_type)
        if month_folders:
            trips = _read_months(spark, month_folders, schema, files_per_month)
            store.publish(taxi_type, month_folders, table.write(trips, rebalance=False))
        elif not table.exists():
            table.publish(Contents(schema.add("source_month", "date")))

    run_concurrently(spark, convert_service, {month.taxi_type for month in selected})
    return plan


def load_or_pin_schema(
    spark: SparkSession, taxi_type: str, schema_path: str, sample_folder: str | None
) -> StructType:
    """Load the pinned schema from the JSON file at `schema_path`, creating it on first use.

    The pinned schema uses the service's declared types. Types inferred from the sample are stored
    in each field's metadata to show which columns had malformed values.
    """
    if not files.exists(spark, schema_path):
        schema = StructType.fromDDL(to_ddl(SERVICE_SCHEMAS[taxi_type]))
        inferred_schema = infer_schema(spark, sample_folder) if sample_folder else []
        for pinned, inferred in zip(schema, inferred_schema):
            pinned.metadata = {
                "header": inferred.name,
                "inferred": inferred.dataType.simpleString(),
            }
            if inferred.name.lower() != pinned.name:
                log.warning(
                    "%s files have %s in place of %s",
                    taxi_type,
                    inferred.name,
                    pinned.name,
                )
        files.write_new_text(
            spark, schema_path, json.dumps(schema.jsonValue(), indent=2)
        )
    return StructType.fromJson(json.loads(files.read_text(spark, schema_path)))


def _read_months(
    spark: SparkSession,
    folders: Mapping[date, str],
    schema: StructType,
    files_per_month: int,
) -> DataFrame:
    """Read all months as typed rows, shuffled once into one partition per output file."""
    raw_df = read_fields(spark, list(folders.values()), schema.names)
    raw_df = raw_df.withColumn("source_month", month_from_path("file_id"))
    month_index = array_position(lit(list(folders)), col("source_month")) - 1
    bucket = pmod(F.hash("file_id") + col("line_no"), lit(files_per_month))
    partition_id = (month_index * files_per_month + bucket).cast("int").alias("task")
    keyed_df = raw_df.select(*schema.names, "source_month", partition_id)
    repartitioned_df = keyed_df.repartitionById(len(folders) * files_per_month, "task")
    typed_cols = (
        parse_or_null(f.name, f.dataType.simpleString()).alias(f.name) for f in schema
    )
    return repartitioned_df.select(*typed_cols, "source_month")
