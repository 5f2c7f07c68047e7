"""Two alternative ways to deduplicate repeated fetches, for consumers that need all raw columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tripmill.operators.incremental import delete_insert
from tripmill.operators.joins import salted_join
from tripmill.plans.interval.staging import COMPOSITE_KEY
from tripmill.sources.tables import Partitioning, Table

FETCH_KEY = ("taxi_type", "vendorid", "tpep_pickup_datetime")
FETCH_PARTITIONING = Partitioning("month", "tpep_pickup_datetime")


def latest_by_composite_key(raw_df: DataFrame) -> DataFrame:
    """Return the latest extracted row per composite key, with the key's row count as `copies`."""
    value_columns = [
        name for name in raw_df.columns if name not in (*COMPOSITE_KEY, "extracted_at")
    ]
    return (
        raw_df.groupBy(*COMPOSITE_KEY)
        .agg(
            F.max(struct("extracted_at", *value_columns)).alias("row"),
            count("*").alias("copies"),
        )
        .select(
            *COMPOSITE_KEY,
            *(f"row.{name}" for name in (*value_columns, "extracted_at")),
            "copies",
        )
    )


def apply_fetches(table: Table, raw_df: DataFrame) -> None:
    """Apply fetches newer than the table's high watermark, as if in extraction order.

    Each fetch is a delete+insert on the keys it contains. Only the latest fetch per key affects
    the result, so all pending fetches are applied in a single commit.
    """
    watermark = table.notes().get("applied_through")
    if watermark:
        raw_df = raw_df.filter(
            col("extracted_at") > lit(watermark).cast("timestamp_ntz")
        )
    new_watermark = raw_df.agg(F.max("extracted_at").cast("string")).first()[0]
    if new_watermark is None and table.exists():
        return
    last_fetch_df = raw_df.groupBy(*FETCH_KEY).agg(
        F.max("extracted_at").alias("last_fetch")
    )
    # Rows with a null in the join key never match, so later fetches never delete them.
    latest_df = salted_join(raw_df, last_fetch_df, FETCH_KEY, "left").filter(
        "last_fetch IS NULL OR extracted_at = last_fetch"
    )
    delete_insert(
        table,
        latest_df.select(*raw_df.columns),
        FETCH_KEY,
        {"applied_through": new_watermark},
    )
