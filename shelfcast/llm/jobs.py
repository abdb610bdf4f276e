"""The corpus operators over a folder of tables, each `job(spark, root) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import decontamination, exact_dedup, fingerprints, language_id, licenses, mixing, passages, pieces, quality, resampling, similarity_join


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_dedup.duplicate_groups(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, sources weighing 3, 1, 2 in turn."""
    return mixing.mix_sources(documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Sketches of every document and of an edited version of it, with their likeness."""
    return fingerprints.fingerprint_edits(documents(spark, root))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the corpus's own labels."""
    return language_id.language_predictions(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document."""
    return licenses.scan_licenses(documents(spark, root), ["doc_id"]).drop("detections")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return pieces.encode_pieces(documents(spark, root), piece_model(), ["doc_id"])


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similarity_join.near_duplicate_groups(documents(spark, root)).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return passages.repeated_passages(documents(spark, root))


def target_resample(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of all documents that is most like the benchmark, drawn with noise."""
    return resampling.resample(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return decontamination.contamination(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
