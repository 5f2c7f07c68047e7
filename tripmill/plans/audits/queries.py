"""Entry points that run each audit on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.times import TimeWindow
from tripmill.plans.audits import fares, layers, raw_files, raw_log
from tripmill.plans.interval.queries import WINDOW
from tripmill.plans.interval.staging import stage_window
from tripmill.plans.warehouse.marts import (
    TOTALS_INPUT_COLUMNS,
    aggregate_monthly_zone_totals,
)
from tripmill.plans.warehouse.queries import SECOND_LOAD_START, split_files
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.plans.warehouse.trips import derive_fact
from tripmill.sources.datasets import Dataset, raw_trips
from tripmill.sources.schemas import SERVICE_SCHEMAS
from tripmill.sources.scratch import create_scratch_folder, stash
from tripmill.sources.tables import Table

MONITORED_SERVICES = ("yellow", "green", "fhv")
MONITORING_WINDOW = TimeWindow.of_days(date(2019, 1, 1), date(2020, 12, 31))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip counts and amounts from the raw layer to the fact table and revenue mart."""
    dataset = Dataset(spark, data_dir)
    fact = derive_fact(dataset, TOTALS_INPUT_COLUMNS)
    return layers.reconcile(
        raw_trips(dataset),
        staged_trips(dataset),
        fact,
        aggregate_monthly_zone_totals(fact),
    )


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Count the trips missed or left stale when the fact table is loaded in two runs."""
    dataset = Dataset(spark, data_dir)
    first_batch, _ = split_files(dataset, second_load_from)
    initial_fact = stash(
        derive_fact(first_batch, layers.DRIFT_INPUT_COLUMNS, exact_pickups=True)
    )
    return layers.drift(
        derive_fact(dataset, layers.DRIFT_INPUT_COLUMNS, exact_pickups=True),
        initial_fact,
    )


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw log rows that staging rejects, and return row counts by reason."""
    quarantine_table = Table(spark, create_scratch_folder(spark, "quarantine"))
    return raw_log.quarantine(
        Dataset(spark, data_dir)["trip_extracts"], quarantine_table
    )


def payment_lookup_coverage(
    spark: SparkSession, data_dir: str, window: TimeWindow = WINDOW
) -> DataFrame:
    """Compute the daily match rate of staged trips against the payment lookup."""
    dataset = Dataset(spark, data_dir)
    staged = stage_window(dataset["trip_extracts"], dataset["payment_lookup"], window)
    return raw_log.payment_coverage(staged, dataset["payment_lookup"])


def dedup_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three deduplication keys by rows removed and collisions of distinct trips."""
    return raw_log.compare_keys(Dataset(spark, data_dir)["trip_extracts"])


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose amounts the publisher changed between consecutive fetches."""
    return raw_log.find_changed_amounts(Dataset(spark, data_dir)["trip_extracts"])


def fetch_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that the publisher added to and withdrew from a file between fetches."""
    return raw_log.compute_fetch_churn(Dataset(spark, data_dir)["trip_extracts"])


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trip location IDs that are missing from the zone lookup, across all services."""
    dataset = Dataset(spark, data_dir)
    return raw_files.find_orphan_locations(
        raw_trips(dataset, SERVICE_SCHEMAS), dataset["taxi_zone_lookup"]
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each monthly file that a load filtered by pickup window would miss."""
    return raw_files.late_rows(raw_trips(Dataset(spark, data_dir), SERVICE_SCHEMAS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of every monthly yellow and green file."""
    return raw_files.profile_columns(raw_trips(Dataset(spark, data_dir)))


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, window: TimeWindow = MONITORING_WINDOW
) -> DataFrame:
    """Flag days when a service has no data or its trip count is far from its rolling baseline."""
    trips = raw_trips(Dataset(spark, data_dir), MONITORED_SERVICES)
    return raw_files.volume_alerts(trips, MONITORED_SERVICES, window)


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips whose total differs from the sum of their charges, per vendor and file."""
    return fares.find_total_mismatches(raw_trips(Dataset(spark, data_dir)))


def fare_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals one to one with their charges, and report matched and unmatched totals."""
    return fares.match_reversals(raw_trips(Dataset(spark, data_dir)))
