"""Ready-made jobs of the text operators: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import decontaminate
from creditlens.llm.exact_duplicates import exact_duplicates
from creditlens.llm.html_text import main_text, train_content
from creditlens.llm.labelled_pages import labelled_pages
from creditlens.llm.manifest import audit, build_manifest, row_digest
from creditlens.llm.mixing import mix_sources
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.quality import quality_score, train_quality
from creditlens.llm.tables import lower_ascii
from creditlens.llm.token_alignment import align_tokens
from creditlens.llm.token_files import token_digests, write_tokens
from creditlens.llm.toxicity import toxicity, train_toxicity
from creditlens.llm.vector_graph import build_index, nearest
from creditlens.session import fresh_dir

EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=2)


def contamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each document that repeats passages of the benchmark."""
    found = decontaminate(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = train_quality(docs, labels.where(~_held_out(3, 1)).select("doc_id", F.col("quality").alias("label")))
    return docs.select("doc_id", _held_out(3, 1).alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def main_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    text = main_text(train_content(labelled_pages()))
    return _table(spark, sf_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity and toxic passages of every document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = train_toxicity(docs, labels.where(~_held_out(5, 0)).select("doc_id", F.col("toxic").alias("label")))
    found = docs.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity(model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.spans")


def source_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Builds the mix of all sources by weight and counts its words from each document."""
    return mix_sources(_table(spark, sf_dir, "documents")).withColumn("target", F.col("target").cast("double"))


def token_files_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token ids and reads them back."""
    path = fresh_dir(spark, "tokens")
    write_tokens(_table(spark, sf_dir, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return token_digests(spark, path)


def exact_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A-Z; the newest stays."""
    return exact_duplicates(_table(spark, sf_dir, "documents"), keep="largest")


def manifest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle tree over all documents, audited after every fifth or so had its text lower-cased."""
    docs = _table(spark, sf_dir, "documents")

    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         F.when(tampered, digest(lower_ascii(F.col("text")))).alias("changed"))
    return audit(build_manifest(leaves.select("doc_id", "source", "leaf", F.coalesce("changed", "leaf").alias("found"))))


def nearest_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of all vectors to every hundredth of them."""
    vectors = _table(spark, sf_dir, "embeddings")
    asked = vectors.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return nearest(build_index(vectors), asked)


def token_alignment_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under two tokenizers, aligned by their bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
