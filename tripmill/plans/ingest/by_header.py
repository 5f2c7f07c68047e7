"""Parse each CSV file using its own header.

Columns are added, reordered and change case between months. Spark's CSV reader applies one schema
to all files, so this module joins lines to their file's header instead. The input has one row per
line: file_id, taxi_type, source_month, line_no (0 for the header) and line_text.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    expr,
    isnotnull,
    lit,
    lower,
    split,
    transform,
    when,
)

from tripmill.functions import prevent_inlining
from tripmill.functions.parsing import parse_or_null
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import ensure_min_parallelism
from tripmill.plans.ingest.months import MonthStore
from tripmill.session import run_concurrently
from tripmill.sources.schemas import SERVICE_SCHEMAS, Columns
from tripmill.sources.scratch import stash
from tripmill.sources.tables import Contents

# Free-text and ID columns. Timestamps are detected by name, and all other columns are doubles.
# That includes counts and codes, because some months use `1.0` where others use `1`.
TEXT_COLUMNS = (
    "store_and_fwd_flag",
    "ehail_fee",
    "dispatching_base_num",
    "affiliated_base_number",
    "hvfhs_license_num",
)
ID_COLUMNS = ("vendorid", "pulocationid", "dolocationid")

# Columns that the publisher added after the trip table schemas were defined.
ADDED_COLUMNS = {"yellow": ("airport_fee",)}


def field_type(name: str) -> str:
    """Return the expected Spark type for a column name."""
    if name.endswith("datetime"):
        return "timestamp_ntz"
    if name in TEXT_COLUMNS:
        return "string"
    return "bigint" if name in ID_COLUMNS else "double"


def file_columns(taxi_type: str) -> Columns:
    """Return all known columns of a service's files, mapped to their types."""
    names = [*SERVICE_SCHEMAS[taxi_type], *ADDED_COLUMNS.get(taxi_type, ())]
    return {name: field_type(name) for name in names}


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header as lowercase `names`, materialized so the result size is known."""
    names = split(lower("line_text"), ",").alias("names")
    return stash(
        lines.filter("line_no = 0").select(
            "file_id", "taxi_type", "source_month", names
        )
    )


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join non-empty data lines to their file's header and split them into `fields`."""
    data_lines = lines.filter("line_no > 0 AND line_text != ''").select(
        "file_id", "line_no", "line_text"
    )
    fields = prevent_inlining(split("line_text", ",")).alias("fields")
    return lookup_join(
        ensure_min_parallelism(data_lines), headers, ["file_id"], "inner"
    ).select("*", fields)


def parse_lines(lines: DataFrame, headers: DataFrame, columns: Columns) -> DataFrame:
    """Parse data lines into typed columns, setting `problem` and `line_text` for invalid lines."""
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name) - 1
    )
    split_df = split_lines(
        lines, headers.withColumn("places", positions.cast("array<int>"))
    )
    raw_exprs = [
        f"get(fields, places[{i}]) AS {name}_text" for i, name in enumerate(columns)
    ]
    typed_cols = {
        name: parse_or_null(f"{name}_text", dtype) for name, dtype in columns.items()
    }
    error_cases = [
        "WHEN size(fields) != size(names) THEN 'wrong number of fields'",
        *(
            f"WHEN {name} IS NULL AND {name}_text != '' THEN 'unreadable {name}'"
            for name in columns
        ),
    ]
    # Each generator starts a new codegen method; a single one would be too large to compile well.
    return (
        split_df.selectExpr("*", f"inline(array(struct({', '.join(raw_exprs)})))")
        .withColumns(typed_cols)
        .withColumn(
            "problem", prevent_inlining(expr(f"CASE {' '.join(error_cases)} END"))
        )
        .withColumn("line_text", when(isnotnull("problem"), col("line_text")))
        .select("file_id", "line_no", "line_text", "problem", *columns, "source_month")
    )


def write_months(
    store: MonthStore, taxi_type: str, parsed: DataFrame, headers: DataFrame
) -> tuple[list[date], Contents]:
    """Write each month's valid rows with the columns present in its files, without publishing.

    Months with the same schema are written in one job. Returns the months and their folders.
    """
    known_cols = list(file_columns(taxi_type))
    layouts = headers.select(
        "source_month", array_intersect(lit(known_cols), "names")
    ).distinct()
    columns_by_month = defaultdict(set)
    for month, names in layouts.collect():
        columns_by_month[month].update(names)
    months_by_schema = defaultdict(list)
    for month, names in columns_by_month.items():
        months_by_schema[tuple(name for name in known_cols if name in names)].append(
            month
        )

    valid_df = parsed.filter("problem IS NULL").select(*known_cols, "source_month")

    def write_schema_group(names: tuple[str, ...]) -> Contents:
        group_df = valid_df.filter(col("source_month").isin(months_by_schema[names]))
        return store.table(taxi_type).write(group_df.select(*names, "source_month"))

    empty_contents = Contents(valid_df.schema.toNullable())
    return sorted(columns_by_month), sum(
        run_concurrently(store.spark, write_schema_group, months_by_schema),
        empty_contents,
    )
