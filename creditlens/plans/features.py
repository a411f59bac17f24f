"""The credit-risk feature recipe: application features, history profile,
encoded feature matrices.

The recipe fixes the column names and constants of the loan tables; the
operators it composes are general. Train and test applicants are unioned
with a marker before anything is joined, so each history table is scanned,
rolled up and joined once for both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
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
from creditlens.operators.encoding import (
    NULL_TOKEN,
    align_columns,
    fill_zero,
    label_encode,
    pooled_vocabulary,
)
from creditlens.operators.join import left_enrich
from creditlens.operators.rollup import ROLLUP_COLUMNS, history_rollups
from creditlens.sources.tables import KEY, LABEL, text_columns

# External credit scores averaged per applicant.
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Columns added by application_features, in the order they are appended.
DERIVED_COLUMNS = [
    "DAYS_EMPLOYED_ANOM", "AGE_YEARS", "EMPLOYED_YEARS",
    "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "CREDIT_TERM", "INCOME_PER_PERSON",
    "EXT_SOURCE_MEAN", "EXT_SOURCE_STD", "DOC_COUNT",
]

HISTORY_COLUMNS = [c for cols in ROLLUP_COLUMNS.values() for c in cols]

_SPLIT = "__is_train"


def application_feature_columns(app: DataFrame) -> dict[str, Column]:
    """The eleven columns application_features sets, as expressions."""
    doc_cols = names_containing(app.columns, "FLAG_DOC")
    employed = sentinel_to_null(F.col("DAYS_EMPLOYED").cast("long"))
    return {
        "DAYS_EMPLOYED": employed,
        "DAYS_EMPLOYED_ANOM": sentinel_flag(F.col("DAYS_EMPLOYED").cast("long")),
        "AGE_YEARS": days_to_years("DAYS_BIRTH", negate=True),
        "EMPLOYED_YEARS": days_to_years(employed, absolute=True),
        "CREDIT_INCOME_RATIO": smoothed_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_INCOME_RATIO": smoothed_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "CREDIT_TERM": smoothed_ratio("AMT_ANNUITY", "AMT_CREDIT"),
        "INCOME_PER_PERSON": smoothed_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
        "EXT_SOURCE_MEAN": row_mean(EXT_SOURCES),
        "EXT_SOURCE_STD": row_std(EXT_SOURCES),
        "DOC_COUNT": row_sum_zero_missing(doc_cols, "long"),
    }


def application_features(app: DataFrame) -> DataFrame:
    """Rewrite DAYS_EMPLOYED and append the ten derived application features.

    Every other column is kept unchanged and in place.
    """
    return app.withColumns(application_feature_columns(app))


def applicant_keys(train: DataFrame, test: DataFrame) -> DataFrame:
    """SK_ID_CURR of every train and test applicant, with a train marker."""
    return (train.select(KEY, F.lit(True).alias(_SPLIT))
            .unionByName(test.select(KEY, F.lit(False).alias(_SPLIT))))


def applicant_history_profile(train: DataFrame, test: DataFrame,
                              tables: dict[str, DataFrame]) -> DataFrame:
    """The 16 rollup columns left-joined onto every train and test applicant.

    Applicants without history get NULLs (sums included); history ids that
    match no applicant are not kept.
    """
    profile = left_enrich(applicant_keys(train, test), history_rollups(tables))
    return profile.select(KEY, *HISTORY_COLUMNS)


@dataclass
class FeatureMatrices:
    """Encoded, zero-filled feature matrices and what produced them."""

    train: DataFrame          # features..., TARGET, SK_ID_CURR
    test: DataFrame           # features..., SK_ID_CURR
    features: list[str]       # model feature names in matrix order
    vocabulary: DataFrame     # COLUMN_NAME, VALUE, CODE
    text_columns: list[str]   # encoded columns
    combined: DataFrame       # both matrices before the split (persist it to write both)


def feature_order(train: DataFrame) -> list[str]:
    """Feature names: application columns (no key, no label), derived, history."""
    app_cols = [c for c in train.columns if c not in (KEY, LABEL)]
    derived = [c for c in DERIVED_COLUMNS if c not in app_cols]
    return app_cols + derived + HISTORY_COLUMNS


def build_features(train: DataFrame, test: DataFrame, tables: dict[str, DataFrame],
                   vocabulary: DataFrame | None = None, null_token: str = NULL_TOKEN,
                   rollups: list[tuple[str, DataFrame]] | None = None) -> FeatureMatrices:
    """Application features, history profile, label codes and zero fill.

    The vocabulary is pooled over train and test unless a stored one is
    given (scoring new applicants); rollups are computed from ``tables``
    unless stored ones are given. Test gets exactly the train feature
    columns in train order: extras are dropped, absent ones are 0. Both
    matrices are filters of one combined frame, so persisting
    ``combined`` lets both be written from a single pass over the history.
    """
    text_cols = text_columns(train, exclude=(KEY, LABEL))
    if vocabulary is None:
        vocabulary = pooled_vocabulary([train, test], text_cols, null_token)
    train_f = application_features(train)
    test_f = application_features(test)
    features = feature_order(train_f)
    app_features = [c for c in features if c not in HISTORY_COLUMNS]
    absent_in_test = [c for c in app_features if c not in test_f.columns]

    both = (train_f.select(KEY, LABEL, *app_features).withColumn(_SPLIT, F.lit(True))
            .unionByName(test_f.select(KEY, *[c for c in app_features if c in test_f.columns])
                         .withColumn(_SPLIT, F.lit(False)), allowMissingColumns=True))
    enriched = left_enrich(both, rollups if rollups is not None else history_rollups(tables))
    encoded = label_encode(enriched, vocabulary, text_cols, null_token)
    if absent_in_test:
        encoded = encoded.withColumns({
            c: F.when(F.col(_SPLIT), F.col(c)).otherwise(F.lit(0).cast(encoded.schema[c].dataType))
            for c in absent_in_test})
    filled = fill_zero(encoded, features).select(_SPLIT, LABEL, KEY, *features)
    train_m = filled.where(F.col(_SPLIT)).select(
        *features, F.col(LABEL).cast(train.schema[LABEL].dataType).alias(LABEL), F.col(KEY).cast("long").alias(KEY))
    test_m = filled.where(~F.col(_SPLIT)).select(*features, F.col(KEY).cast("long").alias(KEY))
    return FeatureMatrices(train_m, test_m, features, vocabulary, text_cols, filled)


def applicant_feature_rows(app: DataFrame, rollups: list[tuple[str, DataFrame]],
                           vocabulary: DataFrame, features: list[str],
                           sizes: dict[str, int], null_token: str = NULL_TOKEN) -> DataFrame:
    """Feature rows (features..., SK_ID_CURR) of new applicants for scoring.

    Applies the same steps as :func:`build_features` with a stored
    vocabulary and stored rollups: a value the vocabulary lacks gets code
    equal to the column's value count, absent features are 0. Only
    projections and joins with stored tables are used (the vocabulary is
    broadcast), so it works on a stream as well as on a batch.
    """
    text_cols = [c for c in features if c in sizes]
    feats = application_features(app)
    app_cols = [c for c in features if c in feats.columns and c not in HISTORY_COLUMNS]
    enriched = left_enrich(feats.select(F.col(KEY).cast("long").alias(KEY), *app_cols), rollups)
    encoded = label_encode(enriched, vocabulary, text_cols, null_token, sizes)
    aligned = align_columns(encoded, features + [KEY])
    return fill_zero(aligned, features)
