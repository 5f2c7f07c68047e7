"""Build, incrementally update and test the warehouse."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmill.functions.keys import fingerprint
from tripmill.functions.money import AMOUNT_SUM_TYPE
from tripmill.functions.times import TimeWindow, timestamp_ntz_literal
from tripmill.operators.checks import (
    log_failures,
    enforce_checks,
    run_checks,
    unique_combination,
)
from tripmill.operators.incremental import (
    Transform,
    compact,
    high_water_mark,
    merge,
    refresh_derived,
    upsert,
)
from tripmill.operators.schema_rules import compare_schema, enforce_schema
from tripmill.operators.unions import tagged_union
from tripmill.plans.warehouse import marts, staging, trips
from tripmill.plans.warehouse.quality import MODEL_TESTS, get_model_tests
from tripmill.plans.warehouse.source_files import SourceFiles
from tripmill.session import run_concurrently
from tripmill.sources.datasets import Inputs, create_literal_df
from tripmill.sources.published import read_seed
from tripmill.sources.tables import TableMetadata, Partition, Partitioning, Table

DEV_WINDOW = TimeWindow(datetime(2019, 1, 1), datetime(2019, 2, 1))

LOOKUP_TABLES = ("taxi_zone_lookup", "payment_type_lookup")

# Non-materialized models, mapped to their staging function and raw source table.
VIEWS = {
    "stg_green_tripdata": (staging.stage_green, "green_tripdata"),
    "stg_yellow_tripdata": (staging.stage_yellow, "yellow_tripdata"),
    "stg_fhv_tripdata": (staging.stage_fhv, "fhv_tripdata"),
}

# Materialized models, mapped to their transform and upstream models.
DERIVED_MODELS = {
    "int_trips_unioned": (
        staging.union_services,
        "stg_green_tripdata",
        "stg_yellow_tripdata",
    ),
    "int_trips": (
        partial(trips.deduplicate, clustered=True),
        "int_trips_unioned",
        "payment_type_lookup",
    ),
    "dim_zones": (marts.zone_dimension, "taxi_zone_lookup"),
    "fct_trips": (trips.trip_fact, "int_trips", "dim_zones"),
    "dim_vendors": (marts.vendor_dimension, "fct_trips"),
    "fct_monthly_zone_revenue": (marts.monthly_zone_revenue, "fct_trips"),
}

# Build order. Models in the same layer don't depend on each other.
LAYERS = (
    (*LOOKUP_TABLES, *VIEWS, "int_trips_unioned"),
    ("int_trips", "dim_zones"),
    ("fct_trips",),
    ("dim_vendors", "fct_monthly_zone_revenue"),
)
MODELS = tuple(model for layer in LAYERS for model in layer)

# Models clustered by pickup time. Deduplication creates the clustering and the fact preserves it.
CLUSTERED_MODELS = ("int_trips", "fct_trips")

# 'month' or 'day'. A merge scans whole partitions for keys, so use 'day' for a very large fact.
FACT_GRAIN_SETTING = "spark.tripmill.fact.grain"

# Table metadata keys: the merged monthly files and their row counts; a signature of the model's
# other dependencies; each file's row count and latest pickup; and whether a lookup was seeded.
_MERGED_FILES_KEY = "merged_files"
_BASIS_KEY = "basis"
_FILE_RANGES_KEY = "reach_of_files"
_SEEDED_KEY = "seeded"

_CANDIDATE_RESULT_SCHEMA = (
    "candidate string, accepted boolean, missing_columns string, extra_columns string, "
    "mistyped_columns string, stored_rows bigint"
)


@dataclass(frozen=True)
class Warehouse:
    """The models of one target, stored under `<root>/<target>` and built from `data`.

    If `window` is set, staging filters pickups to that range to keep a development target small.
    """

    spark: SparkSession
    data: Inputs
    root: str
    target: str = "prod"
    window: TimeWindow | None = None

    def table(self, model: str) -> Table:
        path = f"{self.root}/{self.target}/{model}"
        if model in CLUSTERED_MODELS:
            grain = self.spark.conf.get(FACT_GRAIN_SETTING, "month")
            return Table(
                self.spark, path, Partitioning(grain, "pickup_datetime"), clustered=True
            )
        if model == "fct_monthly_zone_revenue":
            return Table(self.spark, path, Partitioning("month", "revenue_month"))
        return Table(self.spark, path)

    def read(self, model: str) -> DataFrame:
        """Read a materialized model from storage, or compute a staging view from its source."""
        if model not in VIEWS:
            return self.table(model).read()
        transform, source = VIEWS[model]
        return self._in_window(transform(self.data[source]))

    def build(self, models: Collection[str] = MODELS) -> None:
        """Fully rebuild the given models, reading upstream models as they were last stored."""
        unknown = set(models) - set(MODELS)
        if unknown:
            raise ValueError(f"unknown models {sorted(unknown)}; choose from {MODELS}")
        for layer in LAYERS:
            run_concurrently(
                self.spark,
                self._build_model,
                [name for name in layer if name in models],
            )

    def update(self, full_refresh: bool = False, by_file: bool = False) -> None:
        """Incrementally update every model, reading only the raw files that can affect it.

        The fact table loads trips after its high-water mark or, with `by_file`, all trips from new
        files. Existing trips keep their original zone names.
        """
        self.build([*LOOKUP_TABLES, "dim_zones"])
        self.refresh_trips(full_refresh)
        if by_file:
            self.load_new_files(full_refresh)
        else:
            self.load_new_trips(full_refresh, from_stored=True)
        for model in CLUSTERED_MODELS:
            compact(self.table(model))
        self.refresh_revenue()
        self.build(["dim_vendors"])

    def store(self, model: str, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite a model. If the fact or mart fails validation, its table is left unchanged."""
        table = self.table(model)
        if model == "fct_trips":
            table.replace(
                enforce_schema(df, trips.FACT_COLUMNS),
                {_MERGED_FILES_KEY: {}},
                rebalance,
            )
        elif model == "fct_monthly_zone_revenue":
            written = table.write(df)
            enforce_checks(
                table.read(written), [unique_combination(*marts.REVENUE_GRAIN)]
            )
            table.publish(
                written, {"source_version": self.table("fct_trips").version()}
            )
        else:
            table.replace(df, {_BASIS_KEY: None, _SEEDED_KEY: False}, rebalance)

    def offer_facts(self, candidates: Mapping[str, DataFrame]) -> DataFrame:
        """Try to overwrite the fact table with each candidate in turn.

        Schema mismatches are reported in the result instead of raised.
        """
        table, results = self.table("fct_trips"), []
        for name, df in candidates.items():
            schema_diff = compare_schema(df, trips.FACT_COLUMNS)
            if not schema_diff:
                self.store("fct_trips", df)
            mismatches = map(
                ",".join, (schema_diff.missing, schema_diff.extra, schema_diff.mistyped)
            )
            row_count = table.read().count() if table.exists() else 0
            results.append((name, not schema_diff, *mismatches, row_count))
        return create_literal_df(self.spark, results, _CANDIDATE_RESULT_SCHEMA)

    def load_zone_seed(self, path: str) -> None:
        """Replace the zone lookup and its dimension with the contents of a CSV file.

        Later builds and updates keep the seeded lookup instead of reloading it from the input.
        """
        zones = read_seed(self.spark, "taxi_zone_lookup", path)
        self.table("taxi_zone_lookup").replace(zones, {_SEEDED_KEY: True})
        self.build(["dim_zones"])

    def merge_trips(
        self,
        updates: DataFrame,
        metadata: TableMetadata | None = None,
        rebalance: bool = True,
    ) -> set[Partition]:
        """Upsert fact rows by trip ID, including late arrivals, and return affected partitions."""
        fact = enforce_schema(updates, trips.FACT_COLUMNS)
        return upsert(self.table("fct_trips"), fact, ["trip_id"], metadata, rebalance)

    def merge_versions(
        self, staged: DataFrame, metadata: TableMetadata | None = None
    ) -> None:
        """Merge staged rows into the fact, using the same version precedence as a full build."""
        table = self.table("fct_trips")
        fact = self._fact_of(staged)
        merge(table, fact, ["trip_id"], trips.best_versions, metadata, rebalance=False)

    def refresh_trips(self, full_refresh: bool = False) -> None:
        """Refresh the two intermediate models so that they match a full build.

        New files are loaded incrementally. Both models are rebuilt if a loaded file is missing or
        has a different row count, or if the window, grain or payment lookup has changed.
        """
        files = SourceFiles(self.data)
        payment_types = self.read("payment_type_lookup")
        grain = self.table("int_trips").partitioning.grain
        signature = f"{self.window} {grain} {payment_types.agg(fingerprint(payment_types)).first()[0]}"
        metadata = {_MERGED_FILES_KEY: files.sizes, _BASIS_KEY: signature}

        def refresh_model(
            model: str, transform: Transform, write_batch: Callable[..., None]
        ) -> None:
            table = self.table(model)
            stored_metadata = {} if full_refresh else table.notes()
            merged_files = stored_metadata.get(_MERGED_FILES_KEY, {})
            if (
                stored_metadata.get(_BASIS_KEY) != signature
                or not merged_files.items() <= files.sizes.items()
            ):
                table.replace(
                    transform(self._staged(self.data)), metadata, rebalance=False
                )
            elif pending_files := files.sizes.keys() - merged_files.keys():
                write_batch(
                    table,
                    transform(self._staged(files.only(pending_files))),
                    notes=metadata,
                )

        refresh_model("int_trips_unioned", lambda staged: staged, Table.append)
        merge_best = partial(
            merge, key=["trip_id"], choose=trips.best_versions, rebalance=False
        )
        deduplicate = partial(
            trips.deduplicate, payment_types=payment_types, clustered=True
        )
        refresh_model("int_trips", deduplicate, merge_best)

    def load_new_files(self, full_refresh: bool = False) -> None:
        """Merge monthly files that are new or have grown, including late and corrected trips.

        The fact table then matches a full build, provided the source files are append-only.
        """
        fact = self.table("fct_trips")
        files = SourceFiles(self.data)
        metadata = {_MERGED_FILES_KEY: files.sizes}
        merged_files = fact.notes().get(_MERGED_FILES_KEY, {})
        if full_refresh or not fact.exists():
            fact.replace(
                self._fact_of(self._staged(self.data)), metadata, rebalance=False
            )
        elif pending_files := [
            name
            for name, row_count in files.sizes.items()
            if merged_files.get(name) != row_count
        ]:
            self.merge_versions(self._staged(files.only(pending_files)), metadata)

    def load_new_trips(
        self, full_refresh: bool = False, from_stored: bool = False
    ) -> None:
        """Merge trips picked up after the high-water mark, or all trips if there is none yet.

        Late-arriving trips and corrections are skipped; use `load_new_files` or a full refresh to
        load them. After `refresh_trips`, pass `from_stored` to reuse `int_trips` instead of
        deduplicating again.
        """
        table = self.table("fct_trips")
        files = SourceFiles(self.data)
        watermark = None if full_refresh else high_water_mark(table)
        pickup = col("pickup_datetime")
        file_ranges = files.reach(
            {} if full_refresh else table.notes().get(_FILE_RANGES_KEY, {})
        )
        if from_stored:
            fact = self._with_zones(self._stored_trips(watermark))
        elif watermark is None:
            fact = self._fact_of(self._staged(self.data))
        else:
            # All versions of a trip share a pickup second, so skip files ending before the cutoff.
            cutoff = watermark.replace(microsecond=0)
            pending_files = [
                name
                for name, (_, max_pickup) in file_ranges.items()
                if max_pickup >= str(cutoff)
            ]
            fact = self._fact_of(
                self._staged(files.only(pending_files)).filter(
                    pickup >= timestamp_ntz_literal(cutoff)
                )
            )
        if full_refresh:
            table.replace(
                fact,
                {_MERGED_FILES_KEY: {}, _FILE_RANGES_KEY: file_ranges},
                rebalance=False,
            )
        else:
            new_trips = (
                fact
                if watermark is None
                else fact.filter(pickup > timestamp_ntz_literal(watermark))
            )
            self.merge_trips(
                new_trips, {_FILE_RANGES_KEY: file_ranges}, rebalance=False
            )

    def refresh_revenue(
        self, extra_partitions: Collection[Partition] = ()
    ) -> set[Partition]:
        """Recompute the mart for the months in which the fact changed, and return those months.

        Fact partitions in `extra_partitions` are recomputed even if unchanged.
        """
        mart = self.table("fct_monthly_zone_revenue")
        fact = self.table("fct_trips")
        return refresh_derived(mart, fact, marts.monthly_zone_revenue, extra_partitions)

    def test(self, models: Collection[str] = MODELS) -> DataFrame:
        """Run the models' data tests, log failures, and store and return all results."""

        def run_model_tests(model: str) -> DataFrame:
            return run_checks(self.read(model), get_model_tests(model, self.read))

        tested_models = [model for model in MODEL_TESTS if model in models]
        if not tested_models:
            raise ValueError(f"only these models have tests: {list(MODEL_TESTS)}")
        results_by_model = dict(
            zip(
                tested_models,
                run_concurrently(self.spark, run_model_tests, tested_models),
            )
        )
        results = tagged_union("model", results_by_model)
        self.store("test_results", results.withColumnRenamed("check_name", "test"))
        stored_results = self.read("test_results")
        log_failures(stored_results)
        return stored_results

    def failing_rows(self, model: str, test_name: str, column: str) -> DataFrame:
        """Return the rows that fail a test, or the keys for a uniqueness or value test."""
        for check in get_model_tests(model, self.read):
            if (check.name, check.column) == (test_name, column):
                return check.failing(self.read(model))
        raise ValueError(f"{model} has no test {test_name} on {column}")

    def row_counts(self, models: Collection[str] = MODELS) -> DataFrame:
        row_count = count("*").alias("row_count")
        return tagged_union(
            "model", {model: self.read(model).agg(row_count) for model in models}
        )

    def health(self) -> DataFrame:
        """Return health metrics for each derived model.

        Reports the row count, total amount, trips with no zone and failures in the last test run.
        """
        results = self.read("test_results")

        def compute_metrics(model: str) -> DataFrame:
            df = self.read(model)
            amount_expr = next(
                (name for name in df.columns if name.endswith("total_amount")), "NULL"
            )
            unzoned_expr = (
                "count_if(pickup_zone IS NULL)"
                if model == "fct_trips"
                else "bigint(NULL)"
            )
            return df.selectExpr(
                "count(*) AS row_count",
                f"CAST(sum({amount_expr}) AS {AMOUNT_SUM_TYPE}) AS total_amount",
                f"{unzoned_expr} AS unzoned_trips",
            )

        failures = results.groupBy("model").agg(F.sum("failures").alias("failures"))
        metrics = tagged_union(
            "model", {model: compute_metrics(model) for model in DERIVED_MODELS}
        )
        return metrics.join(failures, "model", "left").fillna(0, ["failures"])

    def _in_window(self, staged: DataFrame) -> DataFrame:
        return (
            staged.filter(self.window.holds("pickup_datetime"))
            if self.window
            else staged
        )

    def _staged(self, inputs: Inputs) -> DataFrame:
        return self._in_window(staging.staged_trips(inputs))

    def _fact_of(self, staged: DataFrame) -> DataFrame:
        """Build fact rows from staged trips, partitioned to match the output file layout."""
        payment_types = self._stored_or_computed("payment_type_lookup")
        return self._with_zones(
            trips.deduplicate(staged, payment_types, clustered=True)
        )

    def _with_zones(self, deduplicated: DataFrame) -> DataFrame:
        fact = trips.trip_fact(deduplicated, self._stored_or_computed("dim_zones"))
        return enforce_schema(fact, trips.FACT_COLUMNS)

    def _stored_trips(self, since: datetime | None) -> DataFrame:
        """Read the deduplicated trips, pruning partitions that end before `since`."""
        table = self.table("int_trips")
        if since is None:
            return table.read()
        snapshot = table.contents()
        first_partition = table.partitioning.of_day(since.date())
        return table.read(
            snapshot.only(
                {day for day in snapshot.partitions if day and day >= first_partition}
            )
        )

    def _stored_or_computed(self, model: str) -> DataFrame:
        if self.table(model).exists():
            return self.read(model)
        return self._compute(model, self._stored_or_computed)

    def _compute(self, model: str, read_model: Callable[[str], DataFrame]) -> DataFrame:
        if model in LOOKUP_TABLES:
            return self.data[model]
        transform, *upstream_models = DERIVED_MODELS[model]
        return transform(*map(read_model, upstream_models))

    def _build_model(self, model: str) -> None:
        if model in VIEWS:
            self.read(model).createOrReplaceTempView(f"`{self.target}_{model}`")
        elif not self.table(model).notes().get(_SEEDED_KEY):
            self.store(
                model,
                self._compute(model, self.read),
                rebalance=model not in CLUSTERED_MODELS,
            )
