"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean. The draw depends only on the document ID and
the seed, so no source has to be collected or ranked, regardless of its size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripmill.functions import quoted
from tripmill.llm.columns import unused_column_name, uniform
from tripmill.operators.joins import lookup_join
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.scratch import stash


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `size`, target mixture `share` and repetition `rate` of each `source`.

    `weights` need not sum to 1, and omitted sources get zero weight. If `weights` is None, each
    source is weighted by its size to the power of 1 / `temperature`, which upsamples small sources.
    The mixture is `epochs` times the size of the corpus. `size` is a per-document measure, such as
    token count, and defaults to 1. A null source is treated as its own source, and a null size as
    0. The weight of a missing or zero-size source is redistributed to the others.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs can't be negative, and temperature must be positive"
        )
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    grouped_by_source = docs.groupBy(col("source").cast("string").alias("source"))
    source_sizes = grouped_by_source.agg(F.sum(doc_size).alias("size"))
    if weights is None:
        weighted_sources = source_sizes.withColumn(
            "weight", F.pow("size", 1 / temperature)
        )
    else:
        weights_df = create_literal_df(
            docs.sparkSession, weights.items(), "name string, weight double"
        )
        join_condition = col("source").eqNullSafe(col("name")) & (col("size") > 0)
        weighted_sources = source_sizes.join(weights_df, join_condition, "left")
    weighted_sources = stash(weighted_sources)
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    share = coalesce(col("weight") / (total_weight or 1.0), lit(0.0))
    rate = coalesce(try_divide(share * epochs * (total_size or 0.0), "size"), lit(0.0))
    return weighted_sources.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the `rate` of their `source`, then shuffle all copies globally.

    Columns are preserved. The global row order depends on the seed, not on the input partitioning.
    Null and empty texts are treated like any other. Duplicate rows draw the same copy count, and
    rows with a null ID use their text for the draw. Sources without a rate are dropped.
    """
    source_col, rate_col, copy_col, sort_col = (
        unused_column_name(docs, name) for name in ("source", "rate", "copy", "key")
    )
    # Wrap the join key in an array to make it null-safe: arrays containing null compare as equal.
    source_key = array(col("source").cast("string"))
    source_rates = stash(
        rates.select(source_key.alias(source_col), col("rate").alias(rate_col))
    )
    docs_with_rates = lookup_join(
        docs.withColumn(source_col, source_key), source_rates, [source_col], "inner"
    )

    sampling_key = "doc_id", when(col("doc_id").isNull(), col("text"))
    num_copies = poisson_quantile(uniform("copies", seed, *sampling_key), col(rate_col))
    columns = [quoted(name) for name in docs.columns]
    copies = docs_with_rates.select(
        *columns,
        posexplode(array_repeat(rate_col, num_copies)).alias(copy_col, rate_col)
    )
    keyed_copies = copies.select(
        *columns, uniform("order", seed, *sampling_key, copy_col).alias(sort_col)
    )

    # Sort keys are uniformly distributed, so equal-width range partitions need no sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = keyed_copies.repartitionById(
        num_partitions, (col(sort_col) * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions(sort_col).drop(sort_col)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Terms are computed in log space because the leading ones underflow a double for large means.
    The sum is truncated once the remaining tail is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["reached"] + exp(acc["log_term"])
        return struct(
            (acc["log_term"] + log(mean / (count + 1))).alias("log_term"),
            cdf.alias("reached"),
            (acc["below"] + (cdf <= probability).cast("int")).alias("below"),
        )

    counts = sequence(lit(0), (mean + 9 * sqrt(mean) + 12).cast("int"))
    initial = struct(
        (-mean).alias("log_term"), lit(0.0).alias("reached"), expr("0 AS below")
    )
    return when(mean > 0, aggregate(counts, initial, add_term)["below"]).otherwise(0)
