"""Ingestion of a book catalogue feed. Each response is a JSON object of books keyed by ISBN."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    struct,
    transform,
    trim,
    url_encode,
    when,
    xxhash64,
)

from tripmill.functions import prevent_inlining, let_bind
from tripmill.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    is_json_number,
    is_json_string,
    parse_json_as,
    parse_bigint,
)
from tripmill.operators.dedup import keep_best
from tripmill.operators.sizing import ensure_min_parallelism
from tripmill.session import session_setting
from tripmill.sources.rest import fetch
from tripmill.sources.scratch import stash
from tripmill.sources.tables import TableSet

log = logging.getLogger(__name__)

# Schema of a book record. Fields with inconsistent types in the feed are read as variants.
BOOK_SCHEMA = """struct<
    key: string, title: string, subtitle: string, publish_date: string, notes: string,
    number_of_pages: variant,
    cover: struct<small: string, large: string>,
    authors: array<variant>, publishers: array<variant>, subjects: array<variant>,
    identifiers: struct<isbn_13: array<variant>, shelf_code: array<variant>>,
    ebooks: array<struct<
        availability: string,
        formats: struct<text: struct<url: string>>,
        loans: array<struct<days: bigint>>>>>"""

# Maps the parent table's string columns to their source fields.
TEXT_FIELDS = {
    "book_key": "key",
    "title": "title",
    "subtitle": "subtitle",
    "publish_date": "publish_date",
    "notes": "notes",
}
COVER_FIELDS = {"cover__small": "cover.small", "cover__large": "cover.large"}

# Maps child tables to their source arrays, whose elements are name/URL objects or plain strings.
SIMPLE_LISTS = {
    "books__authors": "authors",
    "books__publishers": "publishers",
    "books__subjects": "subjects",
    "books__identifiers__isbn_13": "identifiers.isbn_13",
    "books__identifiers__shelf_code": "identifiers.shelf_code",
}


def fetch_books(bib_keys: DataFrame, url_template: str) -> DataFrame:
    """Fetch each `bib_key`, substituted for `{}` in the URL, and return `book_responses` rows."""
    requests = bib_keys.select(
        replace(lit(url_template), lit("{}"), url_encode("bib_key")).alias("url")
    )
    response_id = xxhash64("url", "fetched_at").alias("response_id")
    return fetch(requests.dropna().distinct()).select(
        response_id, "fetched_at", "payload"
    )


def parse_books(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one nested row per book, and the IDs of responses that don't parse as JSON objects.

    Payloads are parsed once and materialized, so each output table reads only its own columns.
    """
    books_by_key = prevent_inlining(
        parse_json_as("payload", f"map<string, {BOOK_SCHEMA}>")
    ).alias("members")
    lineage_cols = ("response_id", "fetched_at")
    with session_setting(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF, "true"):
        parsed = stash(
            ensure_min_parallelism(responses)
            .select(*lineage_cols, books_by_key)
            .withColumn("unreadable", isnull("members"))
            .select(
                *lineage_cols,
                "unreadable",
                explode_outer("members").alias("bib_key", "book"),
            )
            .filter("unreadable OR book IS NOT NULL")
            .withColumns(_book_columns())
            .drop("book")
        )
    return parsed.filter("NOT unreadable"), parsed.filter("unreadable").select(
        "response_id"
    )


def build_book_tables(books: DataFrame) -> dict[str, DataFrame]:
    """Build a flat parent table and a child table per array, linked by `row_id` and `parent_id`."""
    lineage_cols = ("response_id", "bib_key")
    page_count_cols = ("number_of_pages", "number_of_pages__v_text")

    def build_child_table(parent_df: DataFrame, array_col: str) -> DataFrame:
        exploded = parent_df.select(
            col("row_id").alias("parent_id"),
            *lineage_cols,
            posexplode(array_col).alias("list_idx", "element"),
        )
        row_id = concat_ws("/", "parent_id", "list_idx").alias("row_id")
        return exploded.select(row_id, "*", "element.*").drop("element")

    ebooks = build_child_table(books, "ebooks").withColumn(
        "formats__text__url", col("formats.text.url")
    )
    return {
        "books": books.select(
            "row_id", *lineage_cols, *TEXT_FIELDS, *page_count_cols, *COVER_FIELDS
        ),
        **{name: build_child_table(books, name) for name in SIMPLE_LISTS},
        "books__ebooks": ebooks.drop("formats", "loans"),
        "books__ebooks__loans": build_child_table(ebooks, "loans"),
    }


def load_books(responses: DataFrame, tables: TableSet) -> None:
    """Overwrite all tables from the previous load and report malformed responses."""
    books, malformed = parse_books(responses)
    tables.replace(build_book_tables(books) | {"unreadable_responses": malformed})
    log_malformed_responses(malformed)


def log_malformed_responses(malformed: DataFrame) -> None:
    """Warn if any payloads failed to parse. Spark's parser is limited to 1,000 nesting levels."""
    if malformed_count := malformed.count():
        log.warning(
            "%d payloads are no JSON object or are nested too deeply to read",
            malformed_count,
        )


def subject_summary(books: DataFrame) -> DataFrame:
    """Return the book count, distinct author count and average page count per subject.

    Only the latest record for each ISBN is used. Subjects and authors are exploded from the same
    row, so a heavily skewed subject only goes through an aggregation, never a join.
    """
    subject_names = transform(
        "books__subjects", lambda subject: lower(trim(subject["name"]))
    )
    versions = books.select(
        "bib_key",
        "fetched_at",
        "response_id",
        "pages",
        array_distinct(subject_names).alias("subjects"),
        array_distinct("books__authors.url").alias("authors"),
    )
    latest_books = keep_best(
        versions, ["bib_key"], [desc("fetched_at"), desc("response_id")]
    )
    is_first_author_row = coalesce("place", lit(0)) == 0
    return (
        latest_books.select(explode("subjects").alias("subject"), "pages", "authors")
        .filter("subject != ''")
        .select(
            "subject", "pages", posexplode_outer("authors").alias("place", "author")
        )
        .groupBy("subject")
        .agg(
            count_if(is_first_author_row).alias("books"),
            count_distinct("author").alias("authors"),
            avg(when(is_first_author_row, col("pages"))).alias("avg_pages"),
        )
    )


def _book_columns() -> dict[str, Column]:
    def parse_element(value: Column) -> Column:
        return let_bind(
            value.try_cast("struct<name: string, url: string>"),
            lambda fields: struct(
                fields["name"].alias("name"),
                fields["url"].alias("url"),
                when(fields.isNull(), value.try_cast("string")).alias("value"),
            ),
        )

    raw_page_count = col("book.number_of_pages")
    page_count_str = when(
        is_json_number(raw_page_count), raw_page_count.try_cast("string")
    )
    return {
        "row_id": concat_ws("/", "response_id", "bib_key"),
        **{
            name: col(f"book.{field}")
            for name, field in (TEXT_FIELDS | COVER_FIELDS).items()
        },
        "pages": page_count_str.try_cast("double"),
        "number_of_pages": parse_bigint(page_count_str),
        "number_of_pages__v_text": when(
            is_json_string(raw_page_count), raw_page_count.try_cast("string")
        ),
        **{
            name: transform(f"book.{field}", parse_element)
            for name, field in SIMPLE_LISTS.items()
        },
        "ebooks": col("book.ebooks"),
    }
