"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; `run`
writes what a stage keeps as Parquet and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import exact_dedup, jobs, mixing, piece_model, pieces, quality, simhash
from spokewise.session import run_folder


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    model = jobs.quality_model(spark, tables_dir)
    return docs.where(quality.score(model, F.col("text")) >= jobs.GOOD)


def distinct_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.mix(docs)


def with_piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    model = piece_model.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.with_ids(docs, model)


STAGES = [
    ("quality classifier", good_text),
    ("exact dedup", distinct_text),
    ("SimHash near-dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("SentencePiece ids", with_piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
