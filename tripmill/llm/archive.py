"""A content-addressed archive of WARC records.

Crawls often fetch duplicate content. The archive stores each payload once, keyed by its SHA-256,
and stores every record's header unchanged. A join reconstructs the original records.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from tripmill.functions import prevent_inlining
from tripmill.llm.bloom import BlockedBloomFilter
from tripmill.operators.joins import join_aggregates
from tripmill.operators.sizing import even_writer
from tripmill.sources import files
from tripmill.sources.scratch import stash


@dataclass(frozen=True)
class Archive:
    """Parquet tables under `root`: `heads` (one row per record) and `payloads` (deduplicated).

    Each crawl adds a directory to both, then writes a commit marker under `complete`. Readers see
    only committed crawls, so an interrupted write is safe to retry. Assumes a single writer.
    """

    spark: SparkSession
    root: str

    def store(self, records: DataFrame) -> None:
        """Append a crawl from a DataFrame with `record_key`, `head` and `payload` columns.

        Payloads stored by earlier crawls are skipped, and null payloads are treated as empty.
        Duplicate rows are preserved and other columns are ignored. Only potential duplicate
        payloads are shuffled, and each task sends at most one copy of each. The input is read three
        times, so it must be deterministic. `record_key` must have the same type in all crawls.
        """
        crawl_id = f"crawl-{uuid4().hex}"
        payload = coalesce("payload", lit(b"")).alias("payload")
        hashed_df = records.select("record_key", "head", payload).withColumn(
            "address", prevent_inlining(unhex(sha2("payload", 256)))
        )
        size = length("payload").cast("long").alias("size")
        self._write(
            "heads", crawl_id, hashed_df.select("record_key", "head", "address", size)
        )

        duplicates_df = self._repeated_addresses(crawl_id)
        maybe_duplicate = BlockedBloomFilter.of(duplicates_df, "address").might_contain(
            col("address")
        )
        payloads_df = hashed_df.select("address", "payload")
        deduped_df = payloads_df.filter(maybe_duplicate).dropDuplicates(["address"])
        new_df = deduped_df.join(
            duplicates_df.filter("stored").hint("merge"), "address", "left_anti"
        )
        self._write(
            "payloads", crawl_id, payloads_df.filter(~maybe_duplicate).union(new_df)
        )
        files.write_new_text(self.spark, f"{self.root}/complete/{crawl_id}", "")

    def records(self) -> DataFrame:
        """Reconstruct the stored records, each with the `holder_key` of its payload.

        `holder_key` is the largest key among records sharing a payload; the others are revisits.
        Payloads are verified against their address and size. A missing or corrupt one fails the job.
        """
        if not (crawl_ids := self._crawls()):
            raise FileNotFoundError(f"no complete archive at {self.root}")
        heads_df = self._read("heads", crawl_ids)
        holder_keys_df = heads_df.groupBy("address").agg(
            F.max("record_key").alias("holder_key")
        )
        enriched_df = stash(join_aggregates(heads_df, holder_keys_df, "address"))
        # Never broadcast payloads: their decompressed size is unbounded. Spark splits skewed keys.
        joined_df = enriched_df.join(
            self._read("payloads", crawl_ids).hint("merge"), "address", "left"
        )
        is_valid = expr(
            "unhex(sha2(payload, 256)) = address AND length(payload) = size"
        )
        error = raise_error(
            concat(lit("missing or damaged payload "), F.hex("address"))
        )
        payload = when(is_valid, col("payload")).otherwise(error).alias("payload")
        return joined_df.select("record_key", "head", payload, "holder_key")

    def _repeated_addresses(self, crawl_id: str) -> DataFrame:
        """Return each `address` that is duplicated within the crawl or is already `stored`."""
        addresses_df = self._read("heads", [crawl_id]).selectExpr(
            "address", "false AS stored"
        )
        if previous_crawls := self._crawls():
            addresses_df = addresses_df.union(
                self._read("payloads", previous_crawls).selectExpr("address", "true")
            )
        aggregates = count("*").alias("uses"), F.max("stored").alias("stored")
        return stash(
            addresses_df.groupBy("address").agg(*aggregates).filter("uses > 1")
        )

    def _crawls(self) -> list[str]:
        markers = files.glob(self.spark, f"{self.root}/complete/crawl-*")
        return [posixpath.basename(marker) for marker in markers]

    def _write(self, table: str, crawl_id: str, df: DataFrame) -> None:
        even_writer(df).parquet(f"{self.root}/{table}/{crawl_id}", compression="zstd")

    def _read(self, table: str, crawl_ids: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.root}/{table}/{crawl_id}" for crawl_id in crawl_ids)
        )
