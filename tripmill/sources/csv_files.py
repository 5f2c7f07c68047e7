"""Readers for plain and gzipped CSV files.

Trip files are unquoted: every comma is a delimiter, and quotes are literal characters.
Lookup files use standard CSV quoting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, split
from pyspark.sql.types import StructType

from tripmill.functions import prevent_inlining, quoted
from tripmill.operators.numbering import number_rows
from tripmill.sources.schemas import Columns, to_ddl

_TRIP_CSV_OPTIONS = {
    "header": True,
    "recursiveFileLookup": True,
    # Spark disables quoting with NUL, which occurs in corrupt files. Use a Unicode noncharacter.
    "quote": "\uffff",
    # Keep the limit high so extra fields on a malformed line are dropped without failing the job.
    "maxColumns": 1_000_000,
}


def read_quoted_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a lookup CSV whose header must match `columns`. Only empty, unquoted fields are null."""
    return spark.read.csv(
        path,
        schema=to_ddl(columns),
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        # With the default, Spark would also read a quoted empty string as null.
        nullValue="\0",
        mode="FAILFAST",
    )


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the trip file schema, using header names and the narrowest types that fit the data."""
    return spark.read.csv(path, inferSchema=True, **_TRIP_CSV_OPTIONS).schema


def read_fields(
    spark: SparkSession, paths: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Parse data lines into string columns by position, along with `file_id` and `line_no`.

    Empty lines are skipped. Empty and missing fields become null, and extra fields are dropped.
    """
    lines = read_lines(spark, paths).filter("line_no > 0 AND line_text != ''")
    split_lines = lines.withColumn(
        "fields", prevent_inlining(split("line_text", ",", len(column_names) + 1))
    )
    field_exprs = (
        f"nullif(get(fields, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(column_names)
    )
    return split_lines.selectExpr("file_id", "line_no", *field_exprs)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line with its file path (`file_id`) and zero-based line number (`line_no`).

    Files are decompressed once into shared storage. Gzip is not splittable, so a single task
    reads each gzipped file, but downstream stages can split the data. A very large file may
    arrive in parts that each repeat the header. Parts in a `skipped_lines=<n>` directory keep
    the line numbers of the original file.
    """
    lines = spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    numbered_lines = number_rows(lines, "line_no", ["file_id"], ["block_start"]).drop(
        "block_start"
    )
    line_offset = "try_cast(split_part(split_part(file_id, '/skipped_lines=', 2), '/', 1) AS bigint)"
    original_line_no = expr(f"if(line_no > 0, line_no + nvl({line_offset}, 0), 0)")
    return numbered_lines.withColumn("line_no", original_line_no)
