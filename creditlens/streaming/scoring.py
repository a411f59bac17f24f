"""Scoring applicants with a stored run, in batches or as a stream.

New applicants get the features of the training matrix from the run's
stored vocabulary and the stored history rollups, then the blend of the
run's fold models and full booster. Every step is a projection or a join
with a stored table, so the same plan scores a batch or a stream. The
stream's progress is checkpointed and each micro-batch lands in the
replay-safe sink, so a restart neither loses nor repeats an applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.encoding import vocabulary_sizes
from creditlens.plans.features import applicant_feature_rows
from creditlens.plans.training import score_test
from creditlens.session import scoring_tasks
from creditlens.sources.tables import KEY
from creditlens.streaming import sink
from creditlens.streaming.files import FILES_PER_BATCH, parquet_stream


def score_applicants(spark: SparkSession, job, applicants: DataFrame,
                     out: str = "SCORE") -> DataFrame:
    """(SK_ID_CURR, SCORE): the stored run's blended default probability."""
    run = job.load_run()
    sizes = vocabulary_sizes(run.vocabulary)
    applicants = job.as_ingested(applicants, "application_test")
    rows = applicant_feature_rows(applicants, job.rollup_tables(), run.vocabulary, run.features,
                                  sizes)
    rows = rows.repartition(scoring_tasks(spark), KEY)
    _, blended = score_test(rows, run.features, run.fold_models, run.full_model, run.blend)
    return blended.select(KEY, F.col("FINAL").alias(out))


def start_scoring_stream(spark: SparkSession, job, source: str, root: str,
                         max_files_per_trigger: int = FILES_PER_BATCH,
                         available_now: bool = True) -> StreamingQuery:
    """Score the applicant files at ``source`` as they arrive."""
    scored = score_applicants(spark, job, parquet_stream(spark, source, max_files_per_trigger),
                              out="TARGET")
    writer = (scored.writeStream.outputMode("append")
              .option("checkpointLocation", f"{root}/_stream_checkpoint")
              .foreachBatch(sink.batch_writer(f"{root}/scores")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = sink.read_all(spark, f"{root}/scores", f"{KEY} long, TARGET double")
    return rows.select(KEY, "TARGET")


def run_scoring_stream(spark: SparkSession, job, source: str, root: str,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the scoring stream over everything available now; all scores."""
    query = start_scoring_stream(spark, job, source, root, max_files_per_trigger)
    query.awaitTermination()
    return read_stream_scores(spark, root)
