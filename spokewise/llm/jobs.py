"""One function of (spark, tables_dir) per corpus job; each returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import (
    exact_dedup, language, mixing, packing, piece_counts, piece_model, pieces, quality, signature_search, simhash,
    token_files, topk)
from spokewise.session import run_folder


#: Documents of this quality or better are kept.
GOOD = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products for every 20th vector."""
    return topk.top_k(_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, k=20, scale=64)


def piece_ids(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pieces.with_ids(docs, piece_model.read(model_path or _tokenizer("piece_bpe_32k.model")))
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "lossless")


def piece_totals(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How many SentencePiece ids every document takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    model = piece_model.read(model_path or _tokenizer("piece_bpe_32k.model"))
    return piece_counts.piece_count(docs, model, F.col("text")).drop("text")


def token_blocks(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids to block files and list what they hold."""
    with open(tokenizer_path or _tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{run_folder(spark, 'token-files')}/blocks"
    token_files.write(_table(spark, tables_dir, "documents"), path, tokenizer, end_id=0)
    return token_files.read_documents(spark, path)


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    """Learned from the documents that labels mark as good, those held out left aside."""
    good = _table(spark, tables_dir, "labels").where("quality = 1").where(~held_out())
    return quality.learn(_table(spark, tables_dir, "documents").where(~held_out()), good)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is good, and the verdict at 0.7."""
    score = quality.score(quality_model(spark, tables_dir), F.col("text"))
    return _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("score", score).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, tables_dir, "documents")
    answer = language.identify(language.learn(docs.where(~held_out())), F.col("text"))
    return docs.select("doc_id", "text").withColumn("answer", answer).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "answer.lang_pred", "answer.score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text that occurs more than once."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word SimHashes link at 4 or fewer bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_plan(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, index = _table(spark, tables_dir, "documents"), f"{run_folder(spark, 'signatures')}/blocks"
    signature_search.build(docs, index)
    return signature_search.search(docs, index, _table(spark, tables_dir, "benchmark"), k=20)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    with open(tokenizer_path or _tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack_documents(_table(spark, tables_dir, "documents"), file.read(), capacity=2048)
