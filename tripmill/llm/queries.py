"""Run the corpus operators with production settings on a folder of `<name>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, when

from tripmill.llm.archive import Archive
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.embeddings import near_duplicate_vectors
from tripmill.llm.lm_scoring import score_documents
from tripmill.llm.minhash import SimilarityConfig, near_duplicate_clusters
from tripmill.llm.mixing import mix_sources, repetition_rates
from tripmill.llm.passages import find_duplicate_passages
from tripmill.llm.sharding import shuffle_into_shards
from tripmill.llm.toxicity import ToxicityModel
from tripmill.llm.warc import PAGE_ID_FIELD, header_field, response_records, sha1_base32
from tripmill.sources.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
SHARDS = 40

# Per-record overhead in a shard, in addition to the text.
FRAMING_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, which is excluded from training for fair evaluation."""
    return crc32(col("doc_id").cast("string")) % num_folds == 2


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents that aren't held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out(TOXICITY_FOLDS))
    return ToxicityModel.fit(read_table(spark, folder, "documents"), labels)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the passages of 50 words or more that a document shares with an earlier one."""
    return find_duplicate_passages(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, repetition_rates(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and return record metadata."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    archive.store(response_records(read_table(spark, folder, "pages")))
    is_revisit = ~col("record_key").eqNullSafe(col("holder_key"))
    return archive.records().select(
        header_field(col("head"), PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(col("payload")).alias("payload_digest"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("holder_key")).alias("refers_to"),
        header_field(col("head"), "WARC-Target-URI").alias("target_uri"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents into shards balanced by row count, and list their assignments."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + FRAMING_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity using only its text."""
    score = train_toxicity_model(spark, folder).score("text").alias("score")
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that appear in documents, verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with five-word shingle similarity >= 0.85, keeping each cluster's first."""
    return near_duplicate_clusters(
        read_table(spark, folder, "documents"), SimilarityConfig(0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95, keeping each cluster's first."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.95)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained on the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_documents(docs, docs.filter(~is_held_out))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
