"""Command-line interface. Run with `python -m tripmill <command>` or through spark-submit."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import re
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmill import plans
from tripmill.functions.times import TimeWindow, utc_now
from tripmill.operators.checks import ChecksFailed
from tripmill.operators.normalize import normalize
from tripmill.plans.feeds.books import fetch_books, load_books
from tripmill.plans.feeds.trip_pages import load_trips, fetch_pages
from tripmill.plans.ingest import months, pinned
from tripmill.plans.ingest.database_load import TRIP_TABLE, ZONE_TABLE, load_database
from tripmill.plans.ingest.landing import list_landed_months
from tripmill.plans.ingest.raw_tables import RawTables
from tripmill.plans.interval.job import DEFAULT_TAXI_TYPES, IntervalJob
from tripmill.plans.layouts.export import export_months, land_fetches
from tripmill.plans.layouts.tables import Layouts, basic_counts
from tripmill.plans.warehouse.build import DEV_WINDOW, MODELS, Warehouse
from tripmill.plans.warehouse.from_csv import build_from_csv
from tripmill.plans.warehouse.quality import MODEL_TESTS, check_source_freshness
from tripmill.session import build_session
from tripmill.sources.database import Database
from tripmill.sources.datasets import Dataset, Inputs, create_literal_df
from tripmill.sources.published import PublishedFiles
from tripmill.sources.schemas import METERED_SERVICES, SERVICE_SCHEMAS, trip_table
from tripmill.sources.tables import TableSet
from tripmill.streaming import monitors, trips
from tripmill.streaming.arrivals import Arrivals

PASSWORD_ENV_VAR = "TRIPMILL_DB_PASSWORD"

STREAMS = {
    "raw-append": trips.raw_append,
    "fact-upsert": trips.fact_upsert,
    "daily-report": trips.daily_report,
    "zone-demand": monitors.zone_demand,
    "base-sessions": monitors.base_sessions,
    "quality-monitor": monitors.quality_monitor,
}

_TIME_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DAY_KWARGS = {"type": date.fromisoformat, "metavar": "DAY"}
_FLAG_KWARGS = {"action": "store_true"}

# Argument definitions for all commands. Each command lists the ones it accepts.
ARGUMENTS = {
    "--master": {"help": "Spark master; leave out under spark-submit"},
    "--rows": {"type": int, "default": 40, "help": "result rows to print"},
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--published": {
        **_FLAG_KWARGS,
        "help": "--data has a Parquet file per month and CSV lookups",
    },
    "--raw": {
        "help": "take the trips from this root of `load-months` instead of --data"
    },
    "--root": {"required": True, "help": "where the job keeps its tables"},
    "query": {"help": "a name from `tripmill list`"},
    "statement": {
        "help": "Spark SQL over input tables, warehouse models and interval tables"
    },
    "--warehouse": {"help": "the root of a warehouse, for its models"},
    "--interval": {"help": "the root of an interval job, for its tables"},
    "--strict": {**_FLAG_KWARGS, "help": "exit with status 1 if a check fails"},
    "--by-file": {
        **_FLAG_KWARGS,
        "help": "merge new monthly files whole, late trips included",
    },
    "--target": {
        "choices": ["prod", "dev"],
        "default": "prod",
        "help": "dev takes one window",
    },
    "--dev-start": {**_TIME_KWARGS, "default": DEV_WINDOW.start},
    "--dev-end": {**_TIME_KWARGS, "default": DEV_WINDOW.end},
    "--select": {
        "nargs": "+",
        "choices": MODELS,
        "default": MODELS,
        "metavar": "MODEL",
    },
    "--csv": {"required": True, "help": "the zone lookup, with a header"},
    "--failing": {
        "nargs": 3,
        "metavar": ("MODEL", "TEST", "COLUMN"),
        "help": "list its rows",
    },
    "--full-refresh": {**_FLAG_KWARGS, "help": "discard what is stored"},
    "--now": {**_TIME_KWARGS, "help": "the clock; by default the present in UTC"},
    "--start": {**_TIME_KWARGS, "required": True, "help": "included"},
    "--end": {**_TIME_KWARGS, "required": True, "help": "excluded"},
    "--first-day": {**_DAY_KWARGS, "required": True},
    "--last-day": {**_DAY_KWARGS, "required": True},
    "--taxi-types": {
        "nargs": "+",
        "choices": METERED_SERVICES,
        "default": DEFAULT_TAXI_TYPES,
    },
    "--config": {
        "required": True,
        "type": Path,
        "help": "JSON or YAML file of month groups",
    },
    "--taxi-type": {
        "nargs": "+",
        "choices": SERVICE_SCHEMAS,
        "default": list(SERVICE_SCHEMAS),
    },
    "--year": {"nargs": "+", "type": int, "default": months.YEARS},
    "--month": {"nargs": "+", "type": int, "default": months.ALL_MONTHS},
    "--force": {**_FLAG_KWARGS, "help": "write finished months again"},
    "--dry-run": {**_FLAG_KWARGS, "help": "only show what would be done"},
    "--convert-only": {**_FLAG_KWARGS, "help": "leave the combined tables as they are"},
    "--landing": {
        "required": True,
        "help": "folder with <taxi type>/<year>/<month>/ CSV files",
    },
    "--sample-month": {
        **_DAY_KWARGS,
        "required": True,
        "help": "the month to infer the schema from",
    },
    "--files-per-month": {"type": int, "default": pinned.FILES_PER_MONTH},
    "service": {"choices": SERVICE_SCHEMAS},
    "--table": {"default": "rides", "help": "the catalog name of the external table"},
    "--url": {"required": True, "help": "JDBC address"},
    "--user": {"help": f"database user, whose password is in ${PASSWORD_ENV_VAR}"},
    "--trip-table": {"default": TRIP_TABLE},
    "--zone-table": {"default": ZONE_TABLE},
    "feed": {"choices": ["trips", "books", "books-any-schema"]},
    "--endpoint": {
        "required": True,
        "help": "URL with {} for the page number or the book's key",
    },
    "--pull-id": {
        "required": True,
        "type": int,
        "help": "a number that no earlier pull has",
    },
    "--keys": {
        "required": True,
        "help": "text file with one key per line, such as ISBN:123",
    },
    "stream": {"choices": STREAMS},
    "--inbox": {
        "required": True,
        "help": "folder whose <table>.parquet/ folders receive files",
    },
    "--files-per-batch": {"type": int},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}

_INPUT_ARGS = ("--data", "--published", "--raw")
_WAREHOUSE_ARGS = (*_INPUT_ARGS, "--root", "--target", "--dev-start", "--dev-end")
_MONTH_ARGS = ("--root", "--config", "--taxi-type", "--year", "--month", "--force")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = (*arg_names, "--master", "--rows", "--output")
        return handler

    return register


@command("query", "--data")
def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one query end to end."""
    queries = discover_queries()
    if options.query not in queries:
        raise ValueError(f"no query is called {options.query}; see `tripmill list`")
    return queries[options.query](spark, options.data)


@command(
    "statement",
    *_INPUT_ARGS,
    "--warehouse",
    "--target",
    "--dev-start",
    "--dev-end",
    "--interval",
)
def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run an ad hoc SQL statement, loading only the tables it references."""
    tokens = set(re.findall(r"\w+", options.statement.lower()))
    data = _load_inputs(spark, options)
    tables = {name: data[name] for name in tokens.intersection(data)}
    if options.warehouse:
        warehouse = _make_warehouse(spark, options, options.warehouse)
        tables |= {
            name: warehouse.read(name)
            for name in tokens.intersection(MODELS) - set(tables)
        }
    if options.interval:
        job_tables = IntervalJob(spark, options.interval).tables()
        tables |= {
            name: job_tables[name].read()
            for name in tokens.intersection(job_tables) - set(tables)
        }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(options.statement)


@command(*_WAREHOUSE_ARGS, "--select")
def warehouse_build(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild and test warehouse models."""
    warehouse = _make_warehouse(spark, options)
    warehouse.build(options.select)
    if MODEL_TESTS.keys() & options.select:
        warehouse.test(options.select)
    return warehouse.row_counts(options.select)


@command(
    "--landing",
    *_MONTH_ARGS,
    "--data",
    "--published",
    "--target",
    "--dev-start",
    "--dev-end",
)
def warehouse_from_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Load landed monthly CSVs, then build and test the warehouse. --data supplies the lookups."""
    warehouse = _make_warehouse(spark, options)
    selected = _selected_months(options)
    return build_from_csv(
        warehouse, options.landing, selected, options.force
    ).row_counts()


@command(*_WAREHOUSE_ARGS, "--full-refresh", "--by-file")
def warehouse_update(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally load new trips into the fact table and refresh all other models."""
    warehouse = _make_warehouse(spark, options)
    warehouse.update(options.full_refresh, options.by_file)
    return warehouse.row_counts(
        ["fct_trips", "fct_monthly_zone_revenue", "dim_vendors"]
    )


@command(*_WAREHOUSE_ARGS, "--select", "--failing", "--strict")
def warehouse_test(spark: SparkSession, options: Options) -> DataFrame:
    """Run the data tests on a built warehouse, or list the rows that fail a given test."""
    warehouse = _make_warehouse(spark, options)
    if options.failing:
        return warehouse.failing_rows(*options.failing)
    results = warehouse.test(options.select).orderBy(
        "passed", "model", "test", "column_name"
    )
    return _enforce_checks(results, "NOT passed", options)


@command("--csv", "--root", "--target")
def load_zones(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the warehouse's zone dimension from a CSV file."""
    warehouse = Warehouse(spark, {}, options.root, options.target)
    warehouse.load_zone_seed(options.csv)
    return warehouse.read("dim_zones")


@command(*_INPUT_ARGS, "--now", "--strict")
def source_freshness(spark: SparkSession, options: Options) -> DataFrame:
    """Report the age of the latest pickup in each raw source."""
    results = check_source_freshness(
        _load_inputs(spark, options), options.now or utc_now()
    )
    return _enforce_checks(results, "past_status = 'error'", options)


@command(
    *_INPUT_ARGS,
    "--root",
    "--start",
    "--end",
    "--taxi-types",
    "--full-refresh",
    "--strict",
)
def interval_run(spark: SparkSession, options: Options) -> DataFrame:
    """Run ingestion, staging, reporting and data quality checks for one time window."""
    job = IntervalJob(spark, options.root)
    window = TimeWindow(options.start, options.end)
    checks = job.run(
        _load_inputs(spark, options), window, options.taxi_types, options.full_refresh
    )
    results = checks.orderBy("passed", "table_name", "check_name", "column_name")
    return _enforce_checks(results, "NOT passed", options)


@command(*_INPUT_ARGS, "--root", "--first-day", "--last-day")
def interval_catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Stage and report pending days from the job's raw log, falling back to `trip_extracts`."""
    job = IntervalJob(spark, options.root)
    data = _load_inputs(spark, options)
    raw_df = job.raw_log.read() if job.raw_log.exists() else data["trip_extracts"]
    job.catch_up(raw_df, data["payment_lookup"], options.first_day, options.last_day)
    return job.completed_days.read().orderBy("run_date", ascending=False)


@command("--landing", *_MONTH_ARGS, "--dry-run", "--convert-only")
def load_months(spark: SparkSession, options: Options) -> DataFrame:
    """Load landed monthly CSVs into one raw table per service, using each month's own header."""
    raw_tables = RawTables(spark, options.root)
    selected = _selected_months(options)
    if options.dry_run:
        landed = list_landed_months(spark, options.landing)
        return _plan_to_frame(
            spark, raw_tables.months.plan(selected, landed, options.force)
        )
    if options.convert_only:
        return _plan_to_frame(
            spark, raw_tables.convert(options.landing, selected, options.force)
        )
    return raw_tables.load(options.landing, selected, options.force).orderBy(
        *months.Month._fields
    )


@command("--landing", *_MONTH_ARGS, "--sample-month", "--files-per-month")
def convert_months(spark: SparkSession, options: Options) -> DataFrame:
    """Convert landed monthly CSVs to Parquet using one pinned schema per service."""
    store = months.MonthStore(spark, options.root)
    selected = _selected_months(options)
    sample_month = options.sample_month.replace(day=1)
    plan = pinned.convert_months(
        options.landing,
        store,
        selected,
        sample_month,
        options.files_per_month,
        options.force,
    )
    return _plan_to_frame(spark, plan)


@command(*_INPUT_ARGS, *_MONTH_ARGS)
def backfill_months(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill the configured months that are missing from the destination."""
    store = months.MonthStore(spark, options.root)
    results = months.backfill(
        _load_inputs(spark, options), store, _selected_months(options), options.force
    )
    return _plan_to_frame(spark, {month: action for month, action, _ in results})


@command("service", *_INPUT_ARGS, "--root")
def export(spark: SparkSession, options: Options) -> DataFrame:
    """Export each month of a service as a separate Parquet table."""
    trips_df = _load_inputs(spark, options)[trip_table(options.service)]
    return export_months(trips_df, options.service, options.root).orderBy("table_name")


@command("--data", "--root", "--table")
def land(spark: SparkSession, options: Options) -> DataFrame:
    """Write fetched monthly files to one external table, overwriting earlier copies."""
    data = Dataset(spark, options.data)
    return land_fetches(
        data["trip_extracts"], data["trip_fetches"], options.root, options.table
    )


@command(*_INPUT_ARGS, "--root")
def cluster(spark: SparkSession, options: Options) -> DataFrame:
    """Write yellow trips partitioned by pickup date and sorted by vendor."""
    table = Layouts(spark, options.root).clustered
    table.replace(_load_inputs(spark, options)["yellow_tripdata"])
    return basic_counts(table.read())


@command(*_INPUT_ARGS, "--url", "--user", "--trip-table", "--zone-table")
def database(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the green trip and zone tables in a relational database."""
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    target = Database(
        spark, options.url, {key: value for key, value in credentials.items() if value}
    )
    return load_database(
        _load_inputs(spark, options), target, options.trip_table, options.zone_table
    )


@command("--endpoint", "--pull-id")
def request_trips(spark: SparkSession, options: Options) -> DataFrame:
    """Fetch the paginated trip feed. Use --output to save the responses."""
    return fetch_pages(spark, options.endpoint, options.pull_id)


@command("--endpoint", "--keys")
def request_books(spark: SparkSession, options: Options) -> DataFrame:
    """Fetch the book catalogue entry for each key. Use --output to save the responses."""
    return fetch_books(spark.read.text(options.keys).toDF("bib_key"), options.endpoint)


@command("feed", "--data", "--root")
def load_feed(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild a feed's tables from its landed responses."""
    data = Dataset(spark, options.data)
    tables = TableSet(spark, options.root)
    if options.feed == "trips":
        load_trips(data["trip_api_pages"], tables)
    elif options.feed == "books":
        load_books(data["book_responses"], tables)
    else:
        tables.replace(
            dict(normalize(data["book_responses"], "response_id", "payload", "books"))
        )
    row_counts = [(name, tables.read(name).count()) for name in tables.names()]
    return create_literal_df(spark, row_counts, "table_name string, row_count bigint")


@command("stream", "--inbox", *_INPUT_ARGS, "--root", "--files-per-batch", "--every")
def stream(spark: SparkSession, options: Options) -> DataFrame:
    """Update a table from a stream of incoming files. --data supplies the lookups."""
    source = Arrivals(spark, options.inbox, options.files_per_batch)
    job = STREAMS[options.stream](source, _load_inputs(spark, options), options.root)
    if options.every:
        job.start(options.every).awaitTermination()
    job.drain()
    return job.table.read()


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public `(spark, data_dir)` functions in each job package's `queries` module."""
    packages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(f"{package.name}.queries") for package in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:28} {function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.master), options)
    except ChecksFailed as exc:
        parser.exit(1, f"tripmill: {exc}\n")
    except (ValueError, FileNotFoundError) as input_error:
        parser.exit(2, f"tripmill: {input_error}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Spark jobs for taxi trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def _load_inputs(spark: SparkSession, options: Options) -> Inputs:
    data = (PublishedFiles if options.published else Dataset)(spark, options.data)
    raw_root = getattr(options, "raw", None)
    return ChainMap(RawTables(spark, raw_root).as_inputs(), data) if raw_root else data


def _enforce_checks(
    results: DataFrame, failure_condition: str, options: Options
) -> DataFrame:
    """Return the check results. In strict mode, print any failed checks and raise instead."""
    failed_df = results.filter(failure_condition)
    if options.strict and (failure_count := failed_df.count()):
        failed_df.show(failure_count, truncate=False)
        raise ChecksFailed(f"failed checks: {failure_count}")
    return results


def _make_warehouse(
    spark: SparkSession, options: Options, root: str | None = None
) -> Warehouse:
    window = (
        TimeWindow(options.dev_start, options.dev_end)
        if options.target == "dev"
        else None
    )
    return Warehouse(
        spark,
        _load_inputs(spark, options),
        root or options.root,
        options.target,
        window,
    )


def _selected_months(options: Options) -> list[months.Month]:
    # PyYAML is an optional dependency, so import it only for YAML configs.
    is_json = options.config.suffix == ".json"
    parse = json.loads if is_json else importlib.import_module("yaml").safe_load
    groups = months.groups_from_config(parse(options.config.read_text()))
    month_filter = months.MonthGroup(options.taxi_type, options.year, options.month)
    return months.select_months(groups, month_filter)


def _plan_to_frame(spark: SparkSession, plan: months.Plan) -> DataFrame:
    rows = [(*month, action.value) for month, action in plan.items()]
    return create_literal_df(
        spark, rows, "taxi_type string, source_month date, action string"
    )
