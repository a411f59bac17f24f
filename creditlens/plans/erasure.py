"""Erasing applicants from everything that a scoring job has stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.rollup import ROLLUPS
from creditlens.plans.scoring_job import ScoringJob
from creditlens.session import work_root
from creditlens.sources import artifacts
from creditlens.sources.checkpoint import read_checkpoint, superseded_versions, write_checkpoint
from creditlens.sources.tables import KEY, RAW_TABLES

LINK_TABLES = {"SK_ID_BUREAU": "bureau", "SK_ID_PREV": "previous_application"}
"""The table that says whose credit or loan an id belongs to."""


def erase_applicants(job: ScoringJob, requested: DataFrame) -> DataFrame:
    """Erases the applicants in ``requested`` (SK_ID_CURR) from the job's stored tables, matrices, scores and submission.

    A row goes if it names a requested applicant, or a credit or loan of one, even
    if it names another applicant or none itself. Returns TABLE_NAME, ROWS_BEFORE,
    ROWS_ERASED and ROWS_LEFT of the eight raw tables; repeated rows count each time.

    Each table is replaced as a whole or not at all, and the tables that link ids to
    applicants come last. So a stopped erasure can be started again and still finds
    every row. A table without such rows is not rewritten. The source files stay as
    they are, and so do older versions of stored tables: :func:`old_copies` lists them.
    """
    spark = job.spark
    work_root(spark)
    ids = {KEY: requested.select(KEY).where(F.col(KEY).isNotNull()).distinct().checkpoint()}
    for key, table in LINK_TABLES.items():
        ids[key] = (read_checkpoint(spark, job.raw_root, table).join(ids[KEY], KEY, "left_semi")
                    .select(key).where(F.col(key).isNotNull()).distinct().checkpoint())

    report = {name: _erase(job.raw_root, name, ids)
              for name in sorted(RAW_TABLES, key=lambda name: name in LINK_TABLES.values())}
    people = {KEY: ids[KEY]}
    for name in ("train_features", "test_features", *(f"rollup_{r}" for r in ROLLUPS)):
        _erase(job.feature_root, name, people)
    if job.complete("training"):
        _erase_scores(job, ids[KEY])
    return spark.createDataFrame([(name, before, erased, before - erased) for name, (before, erased) in report.items()],
                                 "TABLE_NAME string, ROWS_BEFORE long, ROWS_ERASED long, ROWS_LEFT long")


def _erase(root: str, name: str, ids: dict[str, DataFrame]) -> tuple[int, int]:
    """Rows of a stored table before, and rows erased. Only its keys are read to find out whether there are any."""
    spark = next(iter(ids.values())).sparkSession
    table = read_checkpoint(spark, root, name)
    if table is None:
        return 0, 0
    keys = [key for key in ids if key in table.columns]
    before, left = table.count(), _without(table.select(keys), ids, keys).count()
    if left < before:
        write_checkpoint(_without(table, ids, keys), root, name)
    return before, before - left


def _without(table: DataFrame, ids: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    for key in keys:
        table = table.join(ids[key], key, "left_anti")
    return table


def _erase_scores(job: ScoringJob, people: DataFrame) -> None:
    """Stores the run again without the people's scores, and the submission if there is one."""
    run = job.load_run()
    exported = job.complete("export")
    tables = {"oof": run.oof, "test_scores": run.test_scores, "fold_scores": run.fold_scores}
    if any(not t.join(people, KEY, "left_semi").isEmpty() for t in tables.values()):
        left = {name: t.join(people, KEY, "left_anti") for name, t in tables.items()}
        fold_aucs = [(r["FOLD"], r["FOLD_AUC"]) for r in run.fold_aucs.collect()]
        artifacts.save_run(job.spark, replace(run, fold_aucs=fold_aucs, **left), run.vocabulary, job.root, job.stored_run_name)
    if exported and not job.submission().join(people, KEY, "left_semi").isEmpty():
        job.export()


def old_copies(job: ScoringJob) -> list[str]:
    """Folders of replaced tables, which may still hold erased applicants; whoever owns the job's folder removes them."""
    names = {job.raw_root: RAW_TABLES,
             job.feature_root: ["train_features", "test_features", *(f"rollup_{r}" for r in ROLLUPS)]}
    tables = [path for root, stored in names.items() for name in stored
              for path in superseded_versions(job.spark, root, name)]
    return tables + artifacts.superseded_runs(job.spark, job.root, job.stored_run_name) \
        + superseded_versions(job.spark, job.root, "submission")
