"""Ready-made jobs over a folder of raw loan tables.

Each function takes a session and the folder holding the eight raw tables
(``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
store tables write them under the session's shared work folder
(:func:`creditlens.session.work_root`). Jobs that consume a trained run use
one resumable scoring job per input folder, so a run is trained once and
reused by every report built on it.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import (
    days_to_years,
    names_containing,
    row_mean,
    row_std,
    row_sum_zero_missing,
    sentinel_flag,
    sentinel_to_null,
    smoothed_ratio,
)
from creditlens.operators import metrics, rollup
from creditlens.operators.drift import feature_drift
from creditlens.operators.encoding import label_encode, pooled_vocabulary, vocabulary_sizes
from creditlens.operators.export import unique_id_check
from creditlens.operators.join import left_enrich
from creditlens.operators.links import audit_links
from creditlens.operators.loans import earlier_loan_outcomes
from creditlens.operators.models import (
    LogisticParams,
    fit_forest,
    fit_logistic,
    logistic_coefficients,
    score_reasons,
)
from creditlens.operators.rollup import bureau_month_rollup
from creditlens.operators.sampling import (
    balanced_weights,
    positive_weight,
    stratified_folds,
    stratified_split,
)
from creditlens.operators.statistics import (
    infinite_counts,
    apply_fill,
    collect_fill_values,
    fit_approx_medians,
    fit_medians,
    fit_standard_scale,
)
from creditlens.plans.features import (
    EXT_SOURCES,
    applicant_history_profile,
    application_features,
    build_features,
    feature_order,
)
from creditlens.plans.holdout import holdout_aucs
from creditlens.plans.scoring_job import ScoringJob, evaluation_summary, raw_ingest
from creditlens.plans.training import TrainingSettings, score_test
from creditlens.session import fresh_dir, work_root
from creditlens.sources import artifacts, checkpoint
from creditlens.sources.downcast import (
    DOWNCAST_SCHEMA,
    FOOTPRINT_SCHEMA,
    downcast_report,
    footprint_row,
    narrow,
    narrowed_types,
    profile_table,
)
from creditlens.sources.tables import (
    KEY,
    LABEL,
    load_catalog,
    load_table,
    numeric_columns,
    table_path,
    required_columns_report,
    text_columns,
)
from creditlens.streaming.installments import run_installment_rollup_stream
from creditlens.streaming.scoring import run_scoring_stream, score_applicants
from creditlens.sources.fingerprint import same_rows

log = logging.getLogger(__name__)

# Bumped whenever the stored layout of the shared scoring job changes.
_JOB_LAYOUT = "3"


def _applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test applicants together (their ids are disjoint)."""
    train = load_table(spark, base_dir, "application_train")
    test = load_table(spark, base_dir, "application_test")
    return train.drop(LABEL).unionByName(test, allowMissingColumns=True)


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    tables, _ = load_catalog(spark, base_dir)
    return tables


def training_settings() -> TrainingSettings:
    """Settings the ready-made jobs train with: the full recipe."""
    return TrainingSettings(logistic=LogisticParams(tol=1e-6))


def shared_job(spark: SparkSession, base_dir: str) -> ScoringJob:
    """The resumable scoring job for ``base_dir`` under the work folder."""
    digest = hashlib.sha1(f"{_JOB_LAYOUT}:{base_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return ScoringJob(spark, base_dir, f"{work_root(spark)}/shared/{digest}", training_settings())


def _job_through(spark: SparkSession, base_dir: str, stage: str) -> ScoringJob:
    job = shared_job(spark, base_dir)
    job.run(stop_after=stage)
    return job


# -- application features ----------------------------------------------------

def sentinel_to_null_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """DAYS_EMPLOYED with the 365243 sentinel nulled, and its 0/1 flag."""
    app = _applicants(spark, base_dir)
    days = F.col("DAYS_EMPLOYED").cast("long")
    return app.select(KEY, sentinel_to_null(days).alias("DAYS_EMPLOYED"),
                      sentinel_flag(days).alias("DAYS_EMPLOYED_ANOM"))


def days_to_years_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and years employed from signed day offsets."""
    app = _applicants(spark, base_dir)
    employed = sentinel_to_null(F.col("DAYS_EMPLOYED").cast("long"))
    return app.select(KEY, days_to_years("DAYS_BIRTH", negate=True).alias("AGE_YEARS"),
                      days_to_years(employed, absolute=True).alias("EMPLOYED_YEARS"))


def smoothed_ratios_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four application ratios with one added to each denominator."""
    app = _applicants(spark, base_dir)
    return app.select(
        KEY,
        smoothed_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("CREDIT_INCOME_RATIO"),
        smoothed_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_RATIO"),
        smoothed_ratio("AMT_ANNUITY", "AMT_CREDIT").alias("CREDIT_TERM"),
        smoothed_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_PERSON"))


def ext_source_mean_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the present external scores per applicant."""
    return _applicants(spark, base_dir).select(KEY, row_mean(EXT_SOURCES).alias("EXT_SOURCE_MEAN"))


def ext_source_std_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of the present external scores."""
    return _applicants(spark, base_dir).select(KEY, row_std(EXT_SOURCES).alias("EXT_SOURCE_STD"))


def document_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents supplied: row sum over every column whose name contains FLAG_DOC."""
    app = _applicants(spark, base_dir)
    docs = names_containing(app.columns, "FLAG_DOC")
    return app.select(KEY, row_sum_zero_missing(docs, "long").alias("DOC_COUNT"))


def application_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key and the eleven columns application_features sets."""
    feats = application_features(_applicants(spark, base_dir))
    return feats.select(KEY, "DAYS_EMPLOYED", "DAYS_EMPLOYED_ANOM", "AGE_YEARS",
                        "EMPLOYED_YEARS", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
                        "CREDIT_TERM", "INCOME_PER_PERSON", "EXT_SOURCE_MEAN", "EXT_SOURCE_STD",
                        "DOC_COUNT")


# -- history indicators and rollups --------------------------------------------

def credit_active_indicator_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 per bureau credit whose status is exactly Active."""
    b = load_table(spark, base_dir, "bureau")
    return b.select("SK_ID_BUREAU", KEY, rollup.credit_active_bin().alias("CREDIT_ACTIVE_BIN"))


def approval_indicator_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 per earlier application whose status is exactly Approved."""
    p = load_table(spark, base_dir, "previous_application")
    return p.select("SK_ID_PREV", KEY, rollup.approved_flag().alias("APPROVED"))


def payment_delay_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days late and share paid for every instalment payment row."""
    i = load_table(spark, base_dir, "installments_payments")
    return i.select("SK_ID_PREV", KEY, F.col("NUM_INSTALMENT_NUMBER").cast("long"),
                    F.col("DAYS_INSTALMENT").cast("double"),
                    rollup.payment_delay().alias("PAYMENT_DELAY"),
                    rollup.payment_ratio().alias("PAYMENT_RATIO"))


def entity_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card payment rollup: mean, max, sum (0 when none) and row count."""
    cc = load_table(spark, base_dir, "credit_card_balance")
    x = F.col("AMT_PAYMENT_CURRENT").cast("double")
    return rollup.entity_rollup(cc, [
        ("PAYMENT_CURRENT_MEAN", x, "mean"), ("PAYMENT_CURRENT_MAX", x, "max"),
        ("PAYMENT_CURRENT_SUM", x, "sum"), ("PAYMENT_ROWS", x, "rows")])


def bureau_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.bureau_rollup(load_table(spark, base_dir, "bureau"))


def bureau_month_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months, overdue share and worst status of each applicant's credits elsewhere."""
    return bureau_month_rollup(load_table(spark, base_dir, "bureau"), load_table(spark, base_dir, "bureau_balance"))


def previous_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.previous_rollup(load_table(spark, base_dir, "previous_application"))


def installment_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.installment_rollup(load_table(spark, base_dir, "installments_payments"))


def pos_cash_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.pos_cash_rollup(load_table(spark, base_dir, "pos_cash_balance"))


def credit_card_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.credit_card_rollup(load_table(spark, base_dir, "credit_card_balance"))


def applicant_history_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 rollup columns for every train and test applicant."""
    t = _tables(spark, base_dir)
    return applicant_history_profile(t["application_train"], t["application_test"], t)


def fill_zero_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history profile with every missing rollup value set to 0."""
    prof = applicant_history_profile_query(spark, base_dir)
    return prof.fillna(0, subset=[c for c in prof.columns if c != KEY])


def history_link_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows that lead to no applicant, credit or loan; stores them apart."""
    tables = _tables(spark, base_dir)
    known = {KEY: _applicants(spark, base_dir), "SK_ID_BUREAU": tables["bureau"],
             "SK_ID_PREV": tables["previous_application"]}
    links = {"bureau": [KEY], "previous_application": [KEY], "bureau_balance": ["SK_ID_BUREAU"]} | {
        name: [KEY, "SK_ID_PREV"] for name in ("installments_payments", "pos_cash_balance", "credit_card_balance")}
    return audit_links(tables, links, known, fresh_dir(spark, "unlinked"))


def earlier_loan_outcomes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was due, paid and late on each earlier loan."""
    return earlier_loan_outcomes(*(load_table(spark, base_dir, name) for name in (
        "previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance")))


# -- encoding and fitted statistics ---------------------------------------------

def pooled_vocabulary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code table of every text column over train and test together."""
    train = load_table(spark, base_dir, "application_train")
    test = load_table(spark, base_dir, "application_test")
    return pooled_vocabulary([train, test], text_columns(train, exclude=(KEY, LABEL)))


def label_encode_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns of both application tables replaced by their codes.

    The vocabulary is stored (for later scoring) and read back before use.
    """
    train = load_table(spark, base_dir, "application_train")
    test = load_table(spark, base_dir, "application_test")
    cols = text_columns(train, exclude=(KEY, LABEL))
    root = fresh_dir(spark, "vocabulary")
    checkpoint.write_checkpoint(pooled_vocabulary([train, test], cols), root, "vocabulary")
    vocab = checkpoint.read_checkpoint(spark, root, "vocabulary")
    both = train.select(KEY, *cols).unionByName(test.select(KEY, *[c for c in cols
                                                                    if c in test.columns]),
                                                allowMissingColumns=True)
    return label_encode(both, vocab, cols, sizes=vocabulary_sizes(vocab)).select(KEY, *cols)


def median_impute_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and present count of every numeric training column."""
    train = load_table(spark, base_dir, "application_train")
    return fit_medians(train, numeric_columns(train))


def approx_median_impute_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians (bounded rank error) of every numeric training column."""
    train = load_table(spark, base_dir, "application_train")
    return fit_approx_medians(train, numeric_columns(train))


def standard_scale_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of every numeric training column after filling."""
    train = load_table(spark, base_dir, "application_train")
    cols = numeric_columns(train)
    medians = collect_fill_values(fit_medians(train, cols), "MEDIAN")
    filled = apply_fill(train, medians, keep=cols)
    return fit_standard_scale(filled, [c for c in cols if c in medians])


def feature_columns_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features of the training matrix in order, from the columns of the application table."""
    features = feature_order(application_features(load_table(spark, base_dir, "application_train")))
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(features)],
                                 "POSITION int, FEATURE_NAME string")


def feature_drift_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature of the test applicants has moved from the training applicants."""
    tables = _tables(spark, base_dir)
    rollups = rollup.history_rollups(tables)
    work_root(spark)
    # Stored, as the edges and the bins each read them again.
    train, test = (left_enrich(application_features(tables[name]), rollups).checkpoint()
                   for name in ("application_train", "application_test"))
    features = feature_order(application_features(tables["application_train"]))
    text = text_columns(tables["application_train"], exclude=(KEY, LABEL))
    return feature_drift(train, test, text, [c for c in features if c not in text])


def infinite_feature_check_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of +/-infinity per feature of the training matrix."""
    t = _tables(spark, base_dir)
    m = build_features(t["application_train"], t["application_test"], t)
    return infinite_counts(m.train, m.features)


def feature_matrix_train_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded, zero-filled training matrix (features, TARGET, SK_ID_CURR)."""
    t = _tables(spark, base_dir)
    return build_features(t["application_train"], t["application_test"], t).train


def feature_matrix_test_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded, zero-filled test matrix (features, SK_ID_CURR)."""
    t = _tables(spark, base_dir)
    return build_features(t["application_train"], t["application_test"], t).test


# -- storage --------------------------------------------------------------------

def required_columns_check_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per required (table, column): present, and of a usable type."""
    rows = required_columns_report(_tables(spark, base_dir))
    return spark.createDataFrame(rows, "TABLE_NAME string, COLUMN_NAME string, "
                                       "PRESENT boolean, TYPE_OK boolean")


def _per_table(spark: SparkSession, base_dir: str, fn) -> list:
    """``fn(name, table)`` for every raw table, a few tables at a time.

    The tables are independent, so their jobs run side by side from driver
    threads; results come back in table order.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(lambda item: fn(*item), _tables(spark, base_dir).items()))


def numeric_downcast_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounds and narrowed type of every non-text column; stores narrowed tables."""
    root = fresh_dir(spark, "narrowed")

    def one(name: str, df: DataFrame) -> list[tuple]:
        profile = profile_table(df)
        checkpoint.write_checkpoint(narrow(df, narrowed_types(profile)), root, name)
        return downcast_report(name, profile)

    rows = [r for part in _per_table(spark, base_dir, one) for r in part]
    return spark.createDataFrame(rows, DOWNCAST_SCHEMA)


def table_footprint_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and logical bytes before and after narrowing, per table."""
    rows = _per_table(spark, base_dir, lambda name, df: footprint_row(name, profile_table(df)))
    return spark.createDataFrame(rows, FOOTPRINT_SCHEMA)


def parquet_checkpoint_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each raw table as a named checkpoint and verify the stored rows."""
    root = fresh_dir(spark, "checkpoints")

    def one(name: str, df: DataFrame) -> tuple:
        checkpoint.write_checkpoint(df, root, name)
        stored = checkpoint.read_checkpoint(spark, root, name)
        return (name, stored.count(), same_rows(df, stored))

    rows = _per_table(spark, base_dir, one)
    return spark.createDataFrame(rows, "TABLE_NAME string, ROW_COUNT long, SAME_ROWS boolean")


def raw_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, narrow and checkpoint the eight raw tables."""
    rows = raw_ingest(spark, base_dir, fresh_dir(spark, "raw"))
    return spark.createDataFrame(rows, "TABLE_NAME string, ROW_COUNT long, COLUMN_COUNT int")


def feature_matrix_io_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both feature matrices and check what is read back."""
    t = _tables(spark, base_dir)
    m = build_features(t["application_train"], t["application_test"], t)
    m.combined.persist(StorageLevel.MEMORY_AND_DISK)
    root = fresh_dir(spark, "features")
    rows = []
    for name, df in (("train_features", m.train), ("test_features", m.test)):
        checkpoint.write_checkpoint(df, root, name)
        stored = checkpoint.read_checkpoint(spark, root, name)
        rows.append((name, stored.count(), len(stored.columns), same_rows(df, stored)))
    m.combined.unpersist()
    return spark.createDataFrame(rows, "MATRIX_NAME string, ROW_COUNT long, COLUMN_COUNT int, "
                                       "SAME_ROWS boolean")


def check_unique_ids_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id checks of application_test and credit_card_balance."""
    a = unique_id_check(load_table(spark, base_dir, "application_test"), KEY, "application_test")
    c = unique_id_check(load_table(spark, base_dir, "credit_card_balance"), KEY,
                        "credit_card_balance")
    return a.unionByName(c)


# -- sampling and weights -------------------------------------------------------

def stratified_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    train = load_table(spark, base_dir, "application_train").select(KEY, LABEL)
    return stratified_split(train)


def stratified_folds_query(spark: SparkSession, base_dir: str) -> DataFrame:
    train = load_table(spark, base_dir, "application_train").select(KEY, LABEL)
    return stratified_folds(train)


def balanced_weights_query(spark: SparkSession, base_dir: str) -> DataFrame:
    train = load_table(spark, base_dir, "application_train").select(KEY, LABEL)
    return balanced_weights(train)


def positive_weight_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return positive_weight(load_table(spark, base_dir, "application_train"))


# -- models -----------------------------------------------------------------------

def logistic_baseline_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic model fitted on all training rows."""
    train, _, features = _job_through(spark, base_dir, "features").matrices()
    fit = fit_logistic(train, features, LogisticParams())
    return spark.createDataFrame(logistic_coefficients(fit), "FEATURE string, COEFFICIENT double")


def score_reasons_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every feature adds to each test applicant's logistic score."""
    train, test, features = _job_through(spark, base_dir, "features").matrices()
    return score_reasons(fit_logistic(train, features, LogisticParams()), test)


def _split_matrix(spark: SparkSession, base_dir: str):
    train, test, features = _job_through(spark, base_dir, "features").matrices()
    s = training_settings()
    # Stored, as medians, weights, fits and scores each read it again.
    split = stratified_split(train, holdout=s.holdout, seed=s.seed).checkpoint()
    return split, features, s


def forest_baseline_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest fitted on the fit part of the split, scores of the holdout part."""
    split, features, s = _split_matrix(spark, base_dir)
    fit = fit_forest(split.where(~F.col("IN_HOLDOUT")), features, s.forest)
    return fit.score(split.where(F.col("IN_HOLDOUT")), "SCORE", keep=[KEY])


def holdout_auc_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout AUC of both baselines fitted on the same split."""
    split, features, s = _split_matrix(spark, base_dir)
    fit_part, holdout = split.where(~F.col("IN_HOLDOUT")), split.where(F.col("IN_HOLDOUT"))
    n = holdout.count()
    medians = collect_fill_values(fit_medians(fit_part, features), "MEDIAN")
    rows = []
    for name, fit in (("LogisticRegression", fit_logistic(fit_part, features, s.logistic, medians=medians)),
                      ("RandomForest", fit_forest(fit_part, features, s.forest, medians=medians))):
        scored = fit.score(holdout, "SCORE", keep=[KEY, LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
        rows.append((name, metrics.roc_auc(scored, [], "SCORE", LABEL).first()["AUC"], n))
        scored.unpersist()
    return spark.createDataFrame(rows, "MODEL string, HOLDOUT_AUC double, HOLDOUT_ROWS long")


def holdout_boosters_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout AUC of both boosters, of their blend and of a constant score."""
    train, _, features = _job_through(spark, base_dir, "features").matrices()
    s = training_settings()
    return holdout_aucs(
        train, features,
        {"BoostedFolds": s.fold_booster, "BoostedFull": s.full_booster},
        {"Blend": {"BoostedFolds": s.blend["boosted_folds"], "BoostedFull": s.blend["boosted_full"]}, "Constant": {}},
        s.holdout, s.seed, s.fit_partitions)


def boosted_oof_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold scores of the fold-wise boosters of the stored run."""
    run = _job_through(spark, base_dir, "training").load_run()
    return run.oof.select(KEY, F.col("FOLD").cast("int"), "OOF_SCORE")


def fold_average_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test scores of each fold model and their mean, from the stored run."""
    run = _job_through(spark, base_dir, "training").load_run()
    return run.fold_scores


def boosted_full_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test scores of the full-data booster of the stored run."""
    run = _job_through(spark, base_dir, "training").load_run()
    return run.test_scores.select(KEY, F.col("TEST_BOOSTED_FULL").alias("TEST_SCORE"))


def model_auc_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three AUCs a run records: two holdout baselines and the boosted OOF."""
    run = _job_through(spark, base_dir, "training").load_run()
    return artifacts.auc_table(run)


def training_run_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a fresh run (baselines, fold boosters, full booster, blend); test scores."""
    job = ScoringJob(spark, base_dir, fresh_dir(spark, "training"), training_settings())
    job.run(stop_after="training")
    return job.load_run().test_scores


def run_artifacts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the stored run in a new session and rescore the test matrix."""
    job = _job_through(spark, base_dir, "training")
    fresh = spark.newSession()
    run = artifacts.load_run(fresh, job.root, job.stored_run_name)
    test = checkpoint.read_checkpoint(fresh, job.feature_root, "test_features")
    _, rescored = score_test(test, run.features, run.fold_models, run.full_model, run.blend)
    return (run.test_scores.select(KEY, F.col("FINAL").alias("SCORE_SAVED"))
            .join(rescored.select(KEY, F.col("FINAL").alias("SCORE_RELOADED")), KEY))


def score_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score application_test with the stored run's models and vocabulary."""
    job = _job_through(spark, base_dir, "training")
    return score_applicants(spark, job, load_table(spark, base_dir, "application_test"))


def evaluation_run_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline numbers of the stored run's evaluation report."""
    job = _job_through(spark, base_dir, "evaluation")
    return evaluation_summary(spark, job.evaluation_root)


def default_scoring_end_to_end_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job in a fresh folder: raw tables to validated submission."""
    job = ScoringJob(spark, base_dir, fresh_dir(spark, "scoring"), training_settings())
    job.run()
    return job.submission()


def checkpoint_resume_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop a fresh job after the feature stage, then restart it to the end."""
    root = fresh_dir(spark, "resume")
    ScoringJob(spark, base_dir, root, training_settings()).run(stop_after="features")
    restarted = ScoringJob(spark, base_dir, root, training_settings())
    restarted.run()
    return restarted.submission()


def streaming_installment_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instalment rollup maintained by a restartable stream over the payments."""
    return run_installment_rollup_stream(spark, table_path(base_dir, "installments_payments"),
                                         fresh_dir(spark, "stream-installments"))


def streaming_scoring_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants scored as a restartable stream with the stored run."""
    job = _job_through(spark, base_dir, "training")
    return run_scoring_stream(spark, job, table_path(base_dir, "application_test"),
                              fresh_dir(spark, "stream-scoring"))

