"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import (
    contamination,
    credentials,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    sentence_pieces,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.credential_summary(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_summary(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of every document."""
    return token_counts.token_count_summary(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents, benchmark = (_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contamination.contamination_summary(documents, benchmark)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sentence pieces, and back."""
    return sentence_pieces.piece_round_trip(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in token files that hold all documents."""
    return token_files.token_file_summary(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in token sequences of one length."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.toxicity_summary(documents, labels)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_summary(_table(spark, data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_summary(_table(spark, data_dir, "documents"))
