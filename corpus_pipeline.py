"""Prepare a corpus of documents for training: from raw texts to token ids.

Each stage takes what the one before it kept. Between stages the documents are stored in the shared
folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import exact_dedup, jobs, language_id, mixing, pieces, similarity_join
from shelfcast.llm.common import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus's own labels teach; fill in missing labels."""
    model = language_id.train_languages(docs)
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    labelled = language_id.label_languages(whole, model, ["document"]).where("lang_pred != 'und'")
    return labelled.select(*[(F.coalesce("document.lang", "lang_pred") if c == "lang" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return exact_dedup.duplicate_groups(docs, carry=docs.columns).where("kept").select("carried.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = similarity_join.near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    gone = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_key"))
    return docs.join(groups, gone, "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    mixed = mixing.mix_sources(docs, carry=docs.columns)
    return mixed.where("times > 0").select(F.explode(F.array_repeat("carried", F.col("times").cast("int"))).alias("d")).select("d.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids."""
    return pieces.encode_pieces(docs, jobs.piece_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
