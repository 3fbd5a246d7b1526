"""The operators applied to the whole tables of a data folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import quality
from panelcast.llm.exact_text import exact_duplicate_texts
from panelcast.llm.fill_in_middle import assembled, fill_in_middle, restored
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_text import near_duplicate_texts
from panelcast.llm.near_vectors import near_duplicate_vectors
from panelcast.llm.packing import pack_documents
from panelcast.llm.personal_data import BASE_KINDS, KINDS, find_personal_data
from panelcast.llm.sharding import shuffle_into_shards
from panelcast.llm.warc import read_archives, write_archives
from panelcast.session import fresh_work_dir, join_path

SHARDS = 40
# Folds of the labelled documents that are kept for measuring the classifiers.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose shingle sets overlap by three quarters, as components with one document kept."""
    return near_duplicate_texts(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in a fresh shared folder and list the records read back."""
    path = fresh_work_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every tokenized document in sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans",
        *(f"n_{kind}" for kind in KINDS if kind not in BASE_KINDS))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, with the row that stays."""
    return exact_duplicate_texts(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, as components with one vector kept."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with given source weights."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, and digest the results and the texts restored from them."""
    pieces = fill_in_middle(_table(spark, data_dir, "documents"))
    return assembled(restored(pieces)).withColumnRenamed("sha256", "restored_sha256")
