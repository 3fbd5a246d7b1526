"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
data folder, and returns the documents it keeps; the last returns the place of
every piece of text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import quality
from panelcast.llm.exact_text import without_exact_duplicates
from panelcast.llm.mixing import mixed_documents
from panelcast.llm.near_text import without_near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.session import fresh_work_dir, join_path


# A document is rejected if it is likelier bad than good.
REJECTED_BELOW = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled ones."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    scored = quality.with_score(docs, quality.fit_quality(docs, labels), name="_quality")
    return scored.where(f"_quality >= {REJECTED_BELOW}").drop("_quality")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until each source has its share."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("mix", source_mix),
    ("pack", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, each stored in the shared folder before the next reads it."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
