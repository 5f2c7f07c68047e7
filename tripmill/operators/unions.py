"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    # Spark analyses the whole plan at every union, so a balanced tree is cheaper than a long chain.
    left = dfs[: len(dfs) // 2]
    right = dfs[len(dfs) // 2 :]
    return union_by_name(left).unionByName(
        union_by_name(right), allowMissingColumns=True
    )


def tagged_union(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, recording each one's name in a leading column named by `tag_col`."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
