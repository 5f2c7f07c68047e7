"""Pipeline that converts raw documents into shuffled training shards.

Each stage takes the previous stage's output and the input table directory. All stages except
the last preserve the input columns. To run the pipeline on a directory of tables:

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.minhash import drop_near_duplicates
from tripmill.llm.mixing import mix_sources, repetition_rates
from tripmill.llm.queries import (
    SHARDS,
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
)
from tripmill.llm.sharding import shuffle_into_shards, write_shards
from tripmill.llm.toxicity import drop_toxic
from tripmill.session import build_session
from tripmill.sources.scratch import stash


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels table and drop toxic documents. Null text scores as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping the smallest id per group and all blank documents."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so each source, including null, is weighted by the square root of its size."""
    return mix_sources(docs, repetition_rates(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique (`shard`, `slot`) uniformly at random."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data), options.output)
