"""The per-applicant instalment rollup, maintained by Structured Streaming.

Payment rows arrive as files; Spark's streaming aggregation keeps the
running sums, counts and maxima per applicant in its state store and, in
update mode, emits the changed applicants of each micro-batch. Offsets and
state are checkpointed, so a restart neither drops nor re-counts a row, and
exact repeats in the data count again, as in the batch rollup. Updated rows
go to the replay-safe keyed sink (:mod:`creditlens.streaming.sink`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.rollup import ROLLUP_COLUMNS, entity_rollup, installment_aggregations
from creditlens.sources import checkpoint
from creditlens.sources.tables import KEY
from creditlens.streaming import sink
from creditlens.streaming.files import FILES_PER_BATCH, parquet_stream

ROLLUP_SCHEMA = (f"{KEY} long, INSTAL_PAYMENT_DELAY_MEAN double, INSTAL_PAYMENT_DELAY_MAX double, "
                 "INSTAL_PAYMENT_RATIO_MEAN double, INSTAL_AMT_PAYMENT_SUM double, ROWS_SO_FAR long")


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Payment rows of the Parquet files at ``source`` as a stream."""
    return parquet_stream(spark, source, max_files_per_trigger)


def start_installment_rollup(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int = FILES_PER_BATCH,
                             available_now: bool = True) -> StreamingQuery:
    """Start the rollup stream; progress and state live under ``root``."""
    rolled = entity_rollup(payment_stream(spark, source, max_files_per_trigger),
                           [*installment_aggregations(), ("ROWS_SO_FAR", F.lit(1), "rows")])
    writer = (rolled.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_stream_checkpoint")
              .foreachBatch(sink.batch_writer(f"{root}/rollup", KEY)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_installment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The current rollup: newest row per applicant over all batches."""
    return read_counted_rollup(spark, root).drop("ROWS_SO_FAR")


def read_counted_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The current rollup with the number of payment rows behind each applicant."""
    return sink.read_latest_per_key(spark, f"{root}/rollup", KEY, ROLLUP_SCHEMA)


def run_installment_rollup_stream(spark: SparkSession, source: str, root: str,
                                  max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the stream over everything available now and return the rollup."""
    query = start_installment_rollup(spark, source, root, max_files_per_trigger)
    query.awaitTermination()
    return read_installment_rollup(spark, root)


def rollup_after_each_delivery(spark: SparkSession, deliveries: Iterable[DataFrame], root: str) -> DataFrame:
    """The rollup as it stood after every delivery of payment rows, numbered in FILE from 1.

    Each delivery is added to the stream's folder. The stream then restarts
    from its stored progress, reads what is new and stops, and its state is
    stored. Applicants without new rows keep their values.
    """
    states = []
    for number, rows in enumerate(deliveries, 1):
        rows.write.mode("append").parquet(f"{root}/payments")
        start_installment_rollup(spark, f"{root}/payments", root).awaitTermination()
        state = read_counted_rollup(spark, root).select(
            F.lit(number).alias("FILE"), KEY, "ROWS_SO_FAR", *ROLLUP_COLUMNS["installments_payments"])
        states.append(checkpoint.write_checkpoint(state, f"{root}/states", f"after-{number}"))
    return spark.read.parquet(*states)
