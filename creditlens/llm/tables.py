"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.session import fresh_dir, work_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BROADCAST_ROWS = 1_000_000
"""Most rows of a narrow table that are sent to every executor."""


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only. Texts of ASCII alone take Spark's faster lower()."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def stored(df: DataFrame) -> DataFrame:
    """Writes the rows to the shared checkpoint folder and cuts the lineage there.

    Any executor can read them back, so a lost one costs no recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows as a table under the shared folder and reads it back.

    Unlike stored(), computes them once, and leaves their size for Spark to plan joins by.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS, size: Column | None = None) -> DataFrame:
    """A stored table, marked for broadcast if it has at most `limit` rows.

    Where a row can hold many values or a long text, `size` says how many rows it counts for.
    Larger tables come back unmarked, and Spark joins them by a shuffle.
    """
    total = df.count() if size is None else df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of equal keys from a partition that is sorted by them.

    Holds one group at a time; it may span several batches.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(rows):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, key
        if len(rows) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
