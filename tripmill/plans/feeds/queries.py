"""Feed jobs. Each reads a directory of input tables and writes to new scratch tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.normalize import normalize
from tripmill.operators.unions import tagged_union
from tripmill.plans.feeds import books, trip_pages
from tripmill.sources.datasets import Dataset
from tripmill.sources.scratch import create_scratch_folder
from tripmill.sources.tables import TableSet


def api_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips from each paginated pull, from page 1 up to its stop page, into a typed table."""
    tables = _create_scratch_tables(spark)
    trip_pages.load_trips(Dataset(spark, data_dir)["trip_api_pages"], tables)
    return tables.read("trips")


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress and stop reason for each pull of the paginated feed."""
    return trip_pages.audit_pulls(
        trip_pages.build_page_index(Dataset(spark, data_dir)["trip_api_pages"])
    )


def api_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the paginated feed by payment method: trip share, tips and date range."""
    trips, _ = trip_pages.parse_pulls(Dataset(spark, data_dir)["trip_api_pages"])
    return trip_pages.payment_summary(trips)


def books_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load books into a flat parent table with a child table per list; return the parent."""
    return _load_book_tables(spark, data_dir).read("books")


def book_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load books and return the union of the author, publisher, subject and identifier tables."""
    tables = _load_book_tables(spark, data_dir)
    columns = ("response_id", "bib_key", "list_idx", "name", "url", "value")
    child_tables = {
        name: tables.read(name).select(*columns) for name in books.SIMPLE_LISTS
    }
    return tagged_union("child_table", child_tables)


def book_subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books and authors per subject, using the latest record for each book."""
    parsed, malformed = books.parse_books(Dataset(spark, data_dir)["book_responses"])
    books.log_malformed_responses(malformed)
    return books.subject_summary(parsed)


def json_normalize_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the book feed into tables with no predefined schema; list the columns found."""
    responses = Dataset(spark, data_dir)["book_responses"]
    return normalize(responses, "response_id", "payload", "books").columns


def _create_scratch_tables(spark: SparkSession) -> TableSet:
    return TableSet(spark, create_scratch_folder(spark, "feed"))


def _load_book_tables(spark: SparkSession, data_dir: str) -> TableSet:
    tables = _create_scratch_tables(spark)
    books.load_books(Dataset(spark, data_dir)["book_responses"], tables)
    return tables
