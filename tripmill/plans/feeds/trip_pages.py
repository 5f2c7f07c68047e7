"""Paginated trip feed. A pull reads from page 1 until a page is missing, malformed or empty.

Each pull's stop page is computed using only aggregations over one narrow row per page, so no pull
is sorted or collected in a single task, regardless of its page count.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    replace,
    struct,
    trim,
    when,
)

from tripmill.functions import prevent_inlining
from tripmill.functions.json_text import (
    parse_json_array,
    parse_json_objects,
    parse_double,
    parse_bigint,
)
from tripmill.functions.money import sum_cents, sum_or_zero
from tripmill.functions.parsing import parse_or_null
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import ensure_min_parallelism
from tripmill.operators.unions import union_by_name
from tripmill.sources.rest import fetch
from tripmill.sources.schemas import TABLE_SCHEMAS
from tripmill.sources.scratch import stash
from tripmill.sources.tables import TableSet

log = logging.getLogger(__name__)

HTTP_OK = 200
PAGES_PER_BATCH = 64

# Trip field names as they appear in the feed, mapped to their Spark types.
TRIP_FIELDS = {
    "vendor_name": "string",
    "Trip_Pickup_DateTime": "timestamp_ntz",
    "Trip_Dropoff_DateTime": "timestamp_ntz",
    "Passenger_Count": "bigint",
    "Trip_Distance": "double",
    "Payment_Type": "string",
    "Fare_Amt": "double",
    "surcharge": "double",
    "Tip_Amt": "double",
    "Tolls_Amt": "double",
    "Total_Amt": "double",
}


def fetch_pages(
    spark: SparkSession, url: str, pull_id: int, pages_per_step: int = PAGES_PER_BATCH
) -> DataFrame:
    """Fetch one pull as `trip_api_pages` rows, replacing `{}` in the URL with the page number.

    The feed doesn't report a page count, so pages are fetched in batches of parallel requests until
    a batch contains a page with no trips.
    """
    batches = []
    for start_page in count(1, pages_per_step):
        pages = spark.range(start_page, start_page + pages_per_step).select(
            (col("id") + (pull_id << 32)).alias("response_id"),
            lit(pull_id).cast("bigint").alias("pull_id"),
            col("id").cast("int").alias("page_no"),
            replace(lit(url), lit("{}"), col("id").cast("string")).alias("url"),
        )
        batches.append(fetch(pages))
        if batches[-1].filter(_page_trip_count() > 0).count() < pages_per_step:
            break
    return union_by_name(batches).select(*TABLE_SCHEMAS["trip_api_pages"])


def build_page_index(responses: DataFrame) -> DataFrame:
    """Return one row per requested page, with its pull's `stop_page`.

    `response_id` identifies the page's latest successful response. `trips` is the length of that
    response's JSON array, or null if there is no array. `failures` counts non-200 responses.
    """
    return _build_index(
        ensure_min_parallelism(responses).withColumn(
            "trips", prevent_inlining(_page_trip_count())
        )
    )


def audit_pulls(page_index: DataFrame) -> DataFrame:
    """Summarize `build_page_index` output per pull: progress, stop reason and ignored pages."""
    page = col("page_no")
    stop_page = col("stop_page")
    succeeded = isnotnull("response_id")
    stop_reason = (
        when(bool_or((page == stop_page) & (col("trips") == 0)), "empty")
        .when(bool_or((page == stop_page) & succeeded), "malformed")
        .otherwise("missing")
    )
    return page_index.groupBy("pull_id").agg(
        count_if(_is_page_in_range()).alias("pages_read"),
        sum_or_zero(when(_is_page_in_range(), col("trips"))).alias("trips"),
        stop_reason.alias("stop_reason"),
        count_if((page > stop_page) & succeeded).alias("ignored_pages"),
        F.sum("failures").alias("failed_responses"),
    )


def parse_pulls(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed trips from the pages before each pull's stop page, and the page index.

    Payloads are parsed once and materialized as arrays. Values that fail to parse become null.
    """

    def parse_field(name: str, data_type: str) -> Column:
        raw_value = col("trip")[name]
        if data_type == "string":
            return raw_value
        if data_type == "timestamp_ntz":
            return parse_or_null(raw_value, data_type)
        return (
            parse_bigint(raw_value)
            if data_type == "bigint"
            else parse_double(raw_value)
        )

    raw_trips = prevent_inlining(
        parse_json_objects(_successful_payload(), list(TRIP_FIELDS))
    )
    parsed = stash(
        ensure_min_parallelism(responses)
        .withColumn("listed", raw_trips)
        .drop("payload")
    )
    page_index = _build_index(parsed.withColumn("trips", array_size("listed")))
    in_range_df = parsed.join(
        page_index.filter(_is_page_in_range()), "response_id", "left_semi"
    )
    trips = in_range_df.select(
        "pull_id", "page_no", posexplode("listed").alias("list_idx", "trip")
    )
    typed_cols = (
        parse_field(name, dtype).alias(name.lower())
        for name, dtype in TRIP_FIELDS.items()
    )
    return trips.select("pull_id", "page_no", "list_idx", *typed_cols), page_index


def load_trips(responses: DataFrame, tables: TableSet) -> None:
    """Overwrite the `trips` table and the `pulls` audit table, and warn about incomplete pulls."""
    trips, page_index = parse_pulls(responses)
    tables.replace({"trips": trips, "pulls": audit_pulls(page_index)})
    incomplete_count = tables.read("pulls").filter("stop_reason != 'empty'").count()
    if incomplete_count:
        log.warning(
            "%d pulls ended without an empty page; the table `pulls` has them",
            incomplete_count,
        )


def payment_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, trip share, tips and pickup range by normalized payment method."""
    method = lower(trim("payment_type"))
    totals = trips.groupBy(
        when(method != "", method).otherwise("unknown").alias("payment_method")
    ).agg(
        F.count("*").alias("trips"),
        sum_cents("tip_amt").alias("total_tips"),
        F.min("trip_pickup_datetime").alias("first_pickup"),
        F.max("trip_pickup_datetime").alias("last_pickup"),
    )
    totals = stash(totals)
    share = (col("trips") / totals.agg(F.sum("trips")).scalar()).alias("trip_share")
    return totals.select("payment_method", "trips", share, *totals.columns[2:])


def _successful_payload() -> Column:
    return when(col("http_status") == HTTP_OK, col("payload"))


def _page_trip_count() -> Column:
    return array_size(parse_json_array(_successful_payload()))


def _build_index(responses_with_counts: DataFrame) -> DataFrame:
    succeeded = col("http_status") == HTTP_OK
    pages = stash(
        responses_with_counts.groupBy("pull_id", "page_no")
        .agg(
            F.max(when(succeeded, struct("response_id", "trips"))).alias("last"),
            count_if(~succeeded).alias("failures"),
        )
        .select("pull_id", "page_no", "last.*", "failures")
    )
    return lookup_join(pages, stash(_find_stop_pages(pages)), ["pull_id"], "inner")


def _is_page_in_range() -> Column:
    return (col("page_no") >= 1) & (col("page_no") < col("stop_page"))


def _find_stop_pages(pages: DataFrame) -> DataFrame:
    """Find each pull's first page with no trips, which is page 1 or follows a non-empty page."""
    page = col("page_no").cast("bigint")
    has_trips = (page >= 1) & (col("trips") > 0)
    candidates = when(has_trips, array(lit(1), page, page + 1)).otherwise(array(lit(1)))
    return (
        pages.select("*", explode(candidates).alias("candidate"))
        .groupBy("pull_id", "candidate")
        .agg(count_if(has_trips & (col("candidate") == page)).alias("filled"))
        .filter("filled = 0")
        .groupBy("pull_id")
        .agg(F.min("candidate").alias("stop_page"))
    )
