"""The resumable scoring job: raw tables in, validated submission out.

Stages run in order and each stores its output under the job root:

1. ``ingest``     raw tables, numerically narrowed  -> ``raw-<digest>/<table>``
2. ``features``   vocabulary, train and test matrix -> ``features-<digest>/...``
3. ``training``   models, scores, weights and AUCs  -> a run named ``<run name>-<digest>``
4. ``evaluation`` ROC, F1 sweep, report, histograms -> ``evaluation-<digest>/...``
5. ``export``     validated submission CSV          -> ``submission``

Outputs are stored under a digest of what they come from: the source files,
then the settings too. A stage whose outputs for these are all complete is
skipped; a missing or half-written one is rebuilt from the stored outputs of
earlier stages. Other files, tables or settings have other digests, so nothing
stale is ever read, and a change back finds the earlier outputs again.
Every output is written as a new version that counts only once complete
(see :mod:`creditlens.sources.checkpoint`), so a stop at any point - even
inside a write - leaves earlier outputs intact and never a partial table.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import metrics
from creditlens.operators.encoding import pooled_vocabulary
from creditlens.operators.export import (
    latest_submission,
    read_submission,
    select_predictions,
    write_submission,
)
from creditlens.operators.join import attach_by_key
from creditlens.operators.rollup import ROLLUPS
from creditlens.plans.features import build_features
from creditlens.plans.training import TrainingSettings, train_all
from creditlens.sources import artifacts, checkpoint, fs
from creditlens.sources.downcast import footprint_row, narrow, narrowed_types, profile_table
from creditlens.sources.tables import KEY, LABEL, RAW_TABLES, load_catalog, require_columns, \
    table_path, text_columns

log = logging.getLogger(__name__)

STAGES = ["ingest", "features", "training", "evaluation", "export"]

# Tables that are ingested but feed no feature, so a change to them leaves features and models as they are.
UNUSED_TABLES = {"bureau_balance"}

# Stored test series a submission can use, by name.
SUBMISSION_SERIES = {"ensemble": "FINAL", "lgb": "TEST_BOOSTED_FOLDS", "xgb": "TEST_BOOSTED_FULL"}



def raw_ingest(spark: SparkSession, source_dir: str, root: str,
               names: list[str] | None = None, fmt: str = "parquet",
               parallel: int = 4, resume: bool = False) -> list[tuple[str, int, int]]:
    """Load, narrow and checkpoint each raw table; skip missing ones.

    An earlier copy of a table is replaced; with ``resume`` a complete one
    stays, which is right if it comes from the same source. Tables
    are independent, so up to ``parallel`` of them are processed at once
    from driver threads. Returns (TABLE_NAME, ROW_COUNT, COLUMN_COUNT) per
    loaded table, in load order, and logs the logical size saved.
    """
    tables, missing = load_catalog(spark, source_dir, names or RAW_TABLES, fmt)

    def ingest_one(item: tuple[str, DataFrame]) -> tuple[str, int, int]:
        name, df = item
        stored = checkpoint.read_checkpoint(spark, root, name) if resume else None
        if stored is not None:
            return (name, stored.count(), len(stored.columns))
        profile = profile_table(df)
        checkpoint.write_checkpoint(narrow(df, narrowed_types(profile)), root, name)
        _, rows, cols, before, after, saved = footprint_row(name, profile)
        log.info("%s: %d rows, %d columns, %d -> %d bytes (%.1f%% saved)",
                 name, rows, cols, before, after, saved)
        return (name, rows, cols)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(ingest_one, tables.items()))
    if missing:
        log.warning("raw tables skipped: %s", ", ".join(missing))
    return report


def load_stored_tables(spark: SparkSession, root: str,
                       names: list[str] | None = None) -> tuple[dict[str, DataFrame], list[str]]:
    """Reload whichever table checkpoints exist; warn once per missing one."""
    tables, missing = {}, []
    for name in names or RAW_TABLES:
        df = checkpoint.read_checkpoint(spark, root, name)
        if df is None:
            log.warning("checkpoint of %s not found under %s", name, root)
            missing.append(name)
        else:
            tables[name] = df
    return tables, missing


def _digest(value) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True, default=str).encode()).hexdigest()[:12]


@dataclass
class ScoringJob:
    """One scoring run rooted at ``root``; restartable from its checkpoints."""

    spark: SparkSession
    source_dir: str
    root: str
    settings: TrainingSettings = field(default_factory=TrainingSettings)
    run_name: str = "scoring"
    use: str = "ensemble"
    source_format: str = "parquet"

    def __post_init__(self) -> None:
        self.refresh()

    def refresh(self) -> None:
        """Look at the source files and settings again; names all outputs by them."""
        files = {name: fs.file_details(self.spark, table_path(self.source_dir, name, self.source_format))
                 for name in RAW_TABLES}
        used = {name: details for name, details in files.items() if name not in UNUSED_TABLES}
        settings = {k: v for k, v in asdict(self.settings).items() if k != "parallel_fits"}
        self._source = _digest(files)
        self._features = _digest(used)
        self._run = _digest([used, settings])

    @property
    def raw_root(self) -> str:
        return f"{self.root}/raw-{self._source}"

    @property
    def feature_root(self) -> str:
        return f"{self.root}/features-{self._features}"

    @property
    def stored_run_name(self) -> str:
        return f"{self.run_name}-{self._run}"

    @property
    def evaluation_root(self) -> str:
        return f"{self.root}/evaluation-{self._run}"

    @property
    def _export_mark(self) -> tuple[str, str]:
        """File that says what the latest submission holds, and what it has to say now."""
        return f"{self.root}/submission.source", f"{self.stored_run_name} {self.use}"

    # -- completeness -------------------------------------------------------
    def complete(self, stage: str) -> bool:
        s = self.spark
        if stage == "ingest":
            return checkpoint.is_complete(s, self.raw_root, "_manifest")
        if stage == "features":
            return all(checkpoint.is_complete(s, self.feature_root, n)
                       for n in ("vocabulary", "train_features", "test_features"))
        if stage == "training":
            return artifacts.has_run(s, self.root, self.stored_run_name)
        if stage == "evaluation":
            return checkpoint.is_complete(s, self.evaluation_root, "_manifest")
        if stage == "export":
            path, wanted = self._export_mark
            return latest_submission(s, self.root) is not None and (fs.read_text(s, path) or "").strip() == wanted
        raise ValueError(f"unknown stage {stage}")

    # -- stages ---------------------------------------------------------------
    def ingest(self) -> None:
        require_columns(load_catalog(self.spark, self.source_dir, fmt=self.source_format)[0])
        report = raw_ingest(self.spark, self.source_dir, self.raw_root, fmt=self.source_format, resume=True)
        manifest = self.spark.createDataFrame(report, "TABLE_NAME string, ROW_COUNT long, "
                                                      "COLUMN_COUNT int")
        checkpoint.write_checkpoint(manifest.coalesce(1), self.raw_root, "_manifest")

    def stored_tables(self) -> dict[str, DataFrame]:
        tables, _ = load_stored_tables(self.spark, self.raw_root)
        require_columns(tables)
        return tables

    def features(self) -> None:
        """Vocabulary and rollups stored first, then both matrices from one pass."""
        s = self.spark
        tables = self.stored_tables()
        train, test = tables["application_train"], tables["application_test"]
        if not checkpoint.is_complete(s, self.feature_root, "vocabulary"):
            vocab = pooled_vocabulary([train, test], text_columns(train, exclude=(KEY, LABEL)))
            checkpoint.write_checkpoint(vocab, self.feature_root, "vocabulary")
        vocab = checkpoint.read_checkpoint(s, self.feature_root, "vocabulary")
        m = build_features(train, test, tables, vocabulary=vocab, rollups=self.rollup_tables())
        missing = [(name, df) for name, df in (("train_features", m.train),
                                               ("test_features", m.test))
                   if not checkpoint.is_complete(s, self.feature_root, name)]
        if len(missing) > 1:
            m.combined.persist(StorageLevel.MEMORY_AND_DISK)
        for name, df in missing:
            checkpoint.write_checkpoint(df, self.feature_root, name)
        m.combined.unpersist()

    def as_ingested(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` with fractions rounded as ingest has rounded those of ``table``.

        New rows are scored with the precision the run was trained with.
        Integers stay as wide as they come, since new values may lie outside
        the range that the stored table was narrowed to.
        """
        stored = checkpoint.read_checkpoint(self.spark, self.raw_root, table)
        types = {f.name: f.dataType for f in stored.schema.fields if f.dataType.typeName() in ("float", "double")}
        return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                           for c in df.columns])

    def rollup_tables(self) -> list[tuple[str, DataFrame]]:
        """The five history rollups, stored once under the feature folder."""
        s = self.spark
        tables = {}

        def stored(name: str) -> DataFrame:
            df = checkpoint.read_checkpoint(s, self.feature_root, f"rollup_{name}")
            if df is None:
                checkpoint.write_checkpoint(ROLLUPS[name](tables[name]), self.feature_root,
                                            f"rollup_{name}")
                df = checkpoint.read_checkpoint(s, self.feature_root, f"rollup_{name}")
            return df

        if not all(checkpoint.is_complete(s, self.feature_root, f"rollup_{n}") for n in ROLLUPS):
            tables.update(self.stored_tables())
        with ThreadPoolExecutor(max_workers=len(ROLLUPS)) as pool:
            return list(zip(ROLLUPS, pool.map(stored, ROLLUPS)))

    def matrices(self) -> tuple[DataFrame, DataFrame, list[str]]:
        s = self.spark
        train = checkpoint.read_checkpoint(s, self.feature_root, "train_features")
        test = checkpoint.read_checkpoint(s, self.feature_root, "test_features")
        features = [c for c in train.columns if c not in (KEY, LABEL)]
        return train, test, features

    def training(self) -> None:
        train, test, features = self.matrices()
        run = train_all(train, test, features, self.settings)
        vocab = checkpoint.read_checkpoint(self.spark, self.feature_root, "vocabulary")
        artifacts.save_run(self.spark, run, vocab, self.root, self.stored_run_name)
        run.release()

    def evaluation(self) -> None:
        tables = evaluation_tables(self.load_run(), self.matrices()[0])
        for name, df in tables.items():
            checkpoint.write_checkpoint(df, self.evaluation_root, name)
        manifest = self.spark.createDataFrame([(n,) for n in tables], "TABLE_NAME string")
        checkpoint.write_checkpoint(manifest.coalesce(1), self.evaluation_root, "_manifest")

    def export(self) -> None:
        run = self.load_run()
        chosen = select_predictions(run.test_scores, self.use, SUBMISSION_SERIES)
        write_submission(chosen, self.root)
        fs.write_text(self.spark, *self._export_mark)

    # -- driving ----------------------------------------------------------
    def load_run(self) -> artifacts.StoredRun:
        return artifacts.load_run(self.spark, self.root, self.stored_run_name)

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run every stage not yet complete for the source as it is now, in order; returns stages run."""
        self.refresh()
        ran = []
        for stage in STAGES:
            if not self.complete(stage):
                log.info("stage %s: running", stage)
                getattr(self, stage)()
                ran.append(stage)
            else:
                log.info("stage %s: complete, reusing stored output", stage)
            if stage == stop_after:
                break
        return ran

    def submission(self) -> DataFrame:
        path = latest_submission(self.spark, self.root)
        if path is None:
            raise FileNotFoundError("no submission written yet")
        return read_submission(self.spark, path)


def evaluation_tables(run: artifacts.StoredRun, train_matrix: DataFrame) -> dict[str, DataFrame]:
    """The evaluation report of a stored run, as named DataFrames.

    Out-of-fold scores are paired with labels by id (failing on any
    mismatch); the test series are the fold mean, the full booster and the
    blend.
    """
    labels = train_matrix.select(KEY, LABEL)
    oof = attach_by_key(labels, run.oof.select(KEY, "FOLD", "OOF_SCORE"), KEY, "labels",
                        "scores")
    oof_long = oof.select(F.lit("BoostedOOF").alias("MODEL"), F.col("OOF_SCORE").alias("SCORE"),
                          LABEL)
    sweep = metrics.f1_sweep(oof_long)
    best = metrics.best_threshold(sweep)
    t = best.first()["BEST_THRESHOLD"]
    predicted = oof.withColumn("PREDICTED", metrics.apply_threshold(F.col("OOF_SCORE"), t))
    series = run.test_scores.select(F.explode(F.array(
        F.struct(F.lit("BoostedFolds").alias("SERIES"), F.col("TEST_BOOSTED_FOLDS").alias("SCORE")),
        F.struct(F.lit("BoostedFull").alias("SERIES"), F.col("TEST_BOOSTED_FULL").alias("SCORE")),
        F.struct(F.lit("Ensemble").alias("SERIES"), F.col("FINAL").alias("SCORE")))).alias("s")
    ).select("s.*")
    spark = train_matrix.sparkSession
    model_aucs = spark.createDataFrame(
        [(k, v) for k, v in sorted(run.aucs.items())], "MODEL string, AUC double")
    return {
        "roc_curve": metrics.roc_curve(oof_long, ["MODEL"]),
        "f1_sweep": sweep,
        "best_threshold": best,
        "classification_report": metrics.classification_report(predicted),
        "score_histogram": metrics.score_histogram(series),
        "score_stats": metrics.score_stats(series),
        "fold_auc_summary": metrics.fold_auc_summary(oof, "FOLD", "OOF_SCORE", LABEL),
        "model_auc_summary": model_aucs,
    }


def _metric(section: str, name, value) -> F.Column:
    name_col = F.lit(name) if isinstance(name, str) else name
    return F.struct(F.lit(section).alias("SECTION"), name_col.alias("NAME"),
                    value.cast("double").alias("VALUE"))


def evaluation_summary(spark: SparkSession, evaluation_root: str) -> DataFrame:
    """(SECTION, NAME, VALUE): the headline numbers of a stored evaluation."""

    def read(name: str) -> DataFrame:
        return checkpoint.read_checkpoint(spark, evaluation_root, name)

    parts = [
        read("best_threshold").select(F.explode(F.array(
            *[_metric("best_threshold", c, F.col(c))
              for c in ("T_INDEX", "BEST_THRESHOLD", "BEST_F1")])).alias("r")),
        read("classification_report").select(_metric(
            "classification_report", F.concat(F.col("LABEL"), F.lit(".F1")), F.col("F1"))
            .alias("r")),
        read("score_stats").select(F.explode(F.array(*[
            _metric("score_stats", F.concat(F.col("SERIES"), F.lit(f".{c}")), F.col(c))
            for c in ("MIN_SCORE", "MAX_SCORE", "MEAN_SCORE")])).alias("r")),
        read("model_auc_summary").select(
            _metric("model_auc_summary", F.col("MODEL"), F.col("AUC")).alias("r")),
        read("roc_curve").agg(F.count(F.lit(1)).alias("n")).select(
            _metric("roc_curve", "POINTS", F.col("n")).alias("r")),
        read("score_histogram").groupBy("SERIES").agg(F.sum("ROW_COUNT").alias("n")).select(
            _metric("score_histogram", F.concat(F.col("SERIES"), F.lit(".ROWS")), F.col("n"))
            .alias("r")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.SECTION", "r.NAME", "r.VALUE")
