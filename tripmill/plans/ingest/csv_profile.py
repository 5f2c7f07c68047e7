"""Profile monthly CSV files: type inference, schema drift and cast failures.

Lines whose field count differs from their header's are skipped, since their fields can't be mapped
to columns. Fields are pre-aggregated by column before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from tripmill.functions.parsing import (
    NUMBER_PATTERN,
    SAFE_INTEGER_PATTERN,
    parse_or_null,
)
from tripmill.operators.unions import union_by_name
from tripmill.plans.ingest.by_header import (
    ID_COLUMNS,
    TEXT_COLUMNS,
    extract_headers,
    split_lines,
)

# Bit flags for inferred types, narrowest first. A value sets the bit of every compatible type.
_TYPE_BITS = {"integer": 1, "double": 2, "timestamp": 4}
_COLUMN_KEY = ("taxi_type", "source_month", "column_name")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest common type and count non-empty values per service, month and column.

    `position` is the column's lowest 1-based position across the month's headers.
    """
    text = col("text")
    type_mask = (
        when(
            text.rlike(SAFE_INTEGER_PATTERN),
            _TYPE_BITS["integer"] | _TYPE_BITS["double"],
        )
        .when(text.rlike(NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(parse_or_null(text, "timestamp_ntz").isNotNull(), _TYPE_BITS["timestamp"])
        .when(text != "", 0)
    )
    column_stats = (
        _cells(lines)
        .groupBy(*_COLUMN_KEY)
        .agg(
            bit_and(type_mask).alias("fits"),
            count_if(text != "").alias("value_count"),
            F.min(col("place") + 1).alias("position"),
        )
    )
    candidate_types = (
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    inferred_type = coalesce(*candidate_types, lit("string")).alias("inferred_type")
    return column_stats.select(*_COLUMN_KEY, inferred_type, "value_count", "position")


def detect_schema_drift(column_types: DataFrame) -> DataFrame:
    """List columns added, removed, moved or retyped since the service's previous available month.

    `column_types` is the output of `infer_column_types`.
    """
    column_entry = struct(
        "column_name", struct("inferred_type", "value_count", "position")
    )
    month_window = Window.partitionBy("taxi_type").orderBy("source_month")
    schema_pairs = (
        column_types.groupBy("taxi_type", "source_month")
        .agg(map_from_entries(collect_list(column_entry)).alias("new"))
        .withColumn("previous_month", lag("source_month").over(month_window))
        .withColumn("old", lag("new").over(month_window))
        .filter("previous_month IS NOT NULL")
        .withColumn(
            "column_name", explode(array_union(map_keys("old"), map_keys("new")))
        )
    )
    old, new = (try_element_at(side, "column_name") for side in ("old", "new"))

    def build_change(change_type: str, condition: Column, attribute: str) -> Column:
        return struct(
            condition.alias("happened"),
            lit(change_type).alias("change"),
            old[attribute].cast("string").alias("before_value"),
            new[attribute].cast("string").alias("after_value"),
        )

    both_have_values = (old.value_count > 0) & (new.value_count > 0)
    changes = array(
        build_change("added", old.isNull(), "inferred_type"),
        build_change("removed", new.isNull(), "inferred_type"),
        build_change("moved", old.position != new.position, "position"),
        build_change(
            "retyped",
            both_have_values & (old.inferred_type != new.inferred_type),
            "inferred_type",
        ),
    )
    key_cols = ("taxi_type", "source_month", "previous_month", "column_name")
    return (
        schema_pairs.select(*key_cols, inline(changes))
        .filter("happened")
        .drop("happened")
    )


def count_cast_failures(lines: DataFrame) -> DataFrame:
    """Count total fields, empty fields and cast failures per service and non-string column."""
    name, text = col("column_name"), col("text")
    cast_fails = (
        when(name.endswith("datetime"), parse_or_null(text, "timestamp_ntz").isNull())
        .when(name.isin(*ID_COLUMNS), parse_or_null(text, "bigint").isNull())
        .otherwise(~text.rlike(NUMBER_PATTERN))
    )
    counts_by_failure = (
        _cells(lines)
        .filter(~name.isin(*TEXT_COLUMNS))
        .groupBy(
            "taxi_type", name, when((text != "") & cast_fails, text).alias("failure")
        )
        .agg(count(text).alias("fields"), count_if(text == "").alias("empty"))
    )
    is_failure = isnotnull("failure")
    top_failure = F.min(when(is_failure, struct(-col("fields"), "failure")))["failure"]
    return (
        counts_by_failure.groupBy("taxi_type", name)
        .agg(
            F.sum("fields").alias("field_count"),
            F.sum("empty").alias("empty_count"),
            F.sum(when(is_failure, col("fields")).otherwise(0)).alias("failed_count"),
            top_failure.alias("top_failure"),
        )
        .withColumn("strict_ok", col("failed_count") == 0)
    )


def _cells(lines: DataFrame) -> DataFrame:
    """Return one row per field, plus a null-text row per header name so every column appears."""
    headers = extract_headers(lines)
    source_cols = ("taxi_type", "source_month")
    data_cells = (
        split_lines(lines, headers)
        .filter("size(fields) = size(names)")
        .select(*source_cols, "names", posexplode("fields").alias("place", "text"))
        .selectExpr(*source_cols, "place", "names[place] AS column_name", "text")
    )
    header_cells = headers.select(
        *source_cols, posexplode("names").alias("place", "column_name")
    )
    return union_by_name([data_cells, header_cells])
