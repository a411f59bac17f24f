"""Makes training data from raw documents, in five stages.

Every stage takes what the one before has kept, as a table that was written and
read again, so a stopped run loses one stage at most. The first one numbers the
rows (row_id); later ones judge and drop each row by its number, so documents
that share an id or have none are told apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import decontaminate
from creditlens.llm.mixing import mixed_blocks
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.quality import quality_score, train_quality
from creditlens.llm.tables import small_side, stored
from creditlens.llm.token_files import token_digests, write_tokens
from creditlens.session import fresh_dir

BLOCK_WORDS = 4096
"""Words that a source has in the mix at a time; only longer documents are cut."""

BUCKET_SHINGLES = 500_000
"""Shingles of similar documents that one task compares."""


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from all labels, accepts; with a number for each row."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    good = docs.where(quality_score(train_quality(docs, labels)) >= 0.5)
    return good.withColumn("row_id", F.monotonically_increasing_id())


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return _without(docs, near_duplicates(_by_row(docs), task_shingles=BUCKET_SHINGLES).where("not kept"))


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontaminate(_by_row(docs), benchmark).where("contaminated"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources by weight, block by block."""
    mix = mixed_blocks(docs, block=BLOCK_WORDS, whole=True, keep=("source", "lang"))
    return mix.withColumn("n_chars", F.char_length("text").cast("long"))


def token_table(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids in the order of the mix and returns where each of its texts lies in them."""
    path = fresh_dir(spark, "corpus-tokens")
    write_tokens(docs, path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", order=("slot", "place"), ends="ends")
    return token_digests(spark, path)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", unseen_benchmark),
    ("source mix", weighted_sources),
    ("token files", token_table),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with the number of their row as doc_id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    rows = stored(dropped.select(F.col("doc_id").alias("row_id")))
    return docs.join(small_side(rows), "row_id", "left_anti").select(docs.columns)
