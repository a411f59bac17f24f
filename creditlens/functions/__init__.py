"""Reusable column expressions (built-in Spark SQL functions only)."""

from creditlens.functions.columns import (
    DAYS_EMPLOYED_SENTINEL,
    DAYS_PER_YEAR,
    days_to_years,
    difference,
    equals_flag,
    indicator,
    missing_as_null,
    names_containing,
    positive_flag,
    row_count_present,
    row_mean,
    row_std,
    row_sum_zero_missing,
    safe_ratio,
    sentinel_flag,
    sentinel_to_null,
    smoothed_ratio,
)

__all__ = [
    "DAYS_EMPLOYED_SENTINEL",
    "DAYS_PER_YEAR",
    "days_to_years",
    "difference",
    "equals_flag",
    "indicator",
    "missing_as_null",
    "names_containing",
    "positive_flag",
    "row_count_present",
    "row_mean",
    "row_std",
    "row_sum_zero_missing",
    "safe_ratio",
    "sentinel_flag",
    "sentinel_to_null",
    "smoothed_ratio",
]
