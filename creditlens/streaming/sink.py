"""A replay-safe keyed sink for ``foreachBatch``.

Each micro-batch is written as its own checkpoint named after the batch id
(see :mod:`creditlens.sources.checkpoint`). If a batch is replayed after a
restart, the replay writes a newer version of the same batch and readers
take the newest complete version, so no batch counts twice and none is
lost. The current table is the newest row per key, found with one
aggregation (``max_by`` on the batch id).

Each micro-batch writes just its own rows. Where later rows replace earlier
ones of the same key, every ``MERGE_EVERY``th batch also stores the table as it
stands then. Readers take the newest such snapshot and the batches after it,
however long the stream has run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import checkpoint, fs

BATCH_COL = "__batch_id"
MERGE_EVERY = 16
"""Batches from one snapshot to the next: a read touches fewer than this beside the snapshot."""

_BATCH = re.compile(r"^batch-(\d{12})$")
_SNAPSHOT = re.compile(r"^snapshot-(\d{12})$")


def batch_writer(root: str, key: str | None = None, merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` function storing each batch under ``root``.

    With a ``key``, the newest row of each key is stored as a snapshot every
    ``merge_every`` batches. A replayed batch writes its snapshot anew, from the
    one before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checkpoint.write_checkpoint(batch.withColumn(BATCH_COL, F.lit(int(batch_id))),
                                    root, f"batch-{batch_id:012d}")
        if key is not None and (batch_id + 1) % merge_every == 0:
            spark = batch.sparkSession
            rows = spark.read.parquet(*current_paths(spark, root, batch_id))
            checkpoint.write_checkpoint(_newest(rows, key), root, f"snapshot-{batch_id:012d}")

    return write


def _stored(spark: SparkSession, root: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    """Batch id and newest complete version of everything stored under names of the pattern, oldest batch first."""
    found = []
    for name in fs.list_names(spark, root):
        match = pattern.match(name)
        path = checkpoint.latest_complete(spark, root, name) if match else None
        if path is not None:
            found.append((int(match.group(1)), path))
    return found


def current_paths(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The newest snapshot, of a batch earlier than ``before`` if given, and all batches after it."""
    snapshots = [s for s in _stored(spark, root, _SNAPSHOT) if before is None or s[0] < before]
    last, paths = (snapshots[-1][0], [snapshots[-1][1]]) if snapshots else (-1, [])
    return paths + [path for batch, path in _stored(spark, root, _BATCH) if batch > last]


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every stored row of every batch (each batch once)."""
    paths = [path for _, path in _stored(spark, root, _BATCH)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} long")
    return spark.read.parquet(*paths)


def read_latest_per_key(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """The newest stored row of each key."""
    paths = current_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return _newest(spark.read.parquet(*paths), key).drop(BATCH_COL)


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch of each key."""
    columns = [c for c in rows.columns if c != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(BATCH_COL)).alias("__v"))
    return newest.select(key, *[F.col(f"__v.{c}").alias(c) for c in columns])
