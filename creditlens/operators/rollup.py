"""Per-applicant rollups of the history tables.

Every rollup is one ``groupBy(key).agg(...)``: Spark aggregates partially
inside each map task before the shuffle, so an applicant holding a large
share of a table (one holds about a tenth of all instalment rows) sends one
partial row per task, not its rows. Only the columns a rollup needs are
selected, so the Parquet scan reads just those.

Missing-value rules shared by every rollup:

* rows whose key is NULL are dropped; every other row counts, repeats too;
* mean and max skip missing values and are NULL when none is present;
* a sum over no present value is 0 (the group exists, so it is not NULL);
* 0/1 indicators are never NULL, so such rows stay in a rate's denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import (
    difference,
    equals_flag,
    missing_as_null,
    positive_flag,
    smoothed_ratio,
)
from creditlens.sources.tables import KEY

_AGGREGATES = {
    "mean": lambda c: F.avg(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "count": lambda c: F.count(c),
    "rows": lambda c: F.count(F.lit(1)),
}


def entity_rollup(df: DataFrame, aggregations: Sequence[tuple[str, Column, str]],
                  key: str = KEY) -> DataFrame:
    """Roll rows up to one row per non-NULL ``key``.

    ``aggregations`` lists ``(output_name, column, how)`` with ``how`` one of
    mean, max, min, sum (0 when nothing is present), count (present values)
    or rows (all rows of the key).
    """
    inputs = df.where(F.col(key).isNotNull()).select(
        F.col(key), *[col.alias(f"__in{i}") for i, (_, col, _) in enumerate(aggregations)])
    return inputs.groupBy(key).agg(
        *[_AGGREGATES[how](F.col(f"__in{i}")).alias(name)
          for i, (name, _, how) in enumerate(aggregations)])


def _double(name: str) -> Column:
    return missing_as_null(F.col(name).cast("double"))


def bureau_rollup(bureau: DataFrame) -> DataFrame:
    """Age of credits at other lenders, amounts, and the share still active."""
    days = F.col("DAYS_CREDIT").cast("long")
    amount = _double("AMT_CREDIT_SUM")
    return entity_rollup(bureau, [
        ("BUREAU_DAYS_CREDIT_MEAN", days.cast("double"), "mean"),
        ("BUREAU_DAYS_CREDIT_MAX", days, "max"),
        ("BUREAU_AMT_CREDIT_SUM_MEAN", amount, "mean"),
        ("BUREAU_AMT_CREDIT_SUM_SUM", amount, "sum"),
        ("BUREAU_ACTIVE_MEAN", credit_active_bin(), "mean"),
    ])


def credit_active_bin() -> Column:
    """1 where CREDIT_ACTIVE is exactly "Active" (case and spaces matter)."""
    return equals_flag("CREDIT_ACTIVE", "Active")


def approved_flag() -> Column:
    """1 where NAME_CONTRACT_STATUS is exactly "Approved"."""
    return equals_flag("NAME_CONTRACT_STATUS", "Approved")


def previous_rollup(previous: DataFrame) -> DataFrame:
    """Mean amounts asked and granted in earlier applications, approval rate."""
    return entity_rollup(previous, [
        ("PREV_APP_MEAN", _double("AMT_APPLICATION"), "mean"),
        ("PREV_CREDIT_MEAN", _double("AMT_CREDIT"), "mean"),
        ("PREV_APPROVAL_RATE", approved_flag(), "mean"),
    ])


def payment_delay() -> Column:
    """Days paid after the due day (negative when early, NULL when unpaid)."""
    return difference("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")


def payment_ratio() -> Column:
    """Amount paid over amount due plus one."""
    return smoothed_ratio("AMT_PAYMENT", "AMT_INSTALMENT")


def installment_aggregations() -> list[tuple[str, Column, str]]:
    return [
        ("INSTAL_PAYMENT_DELAY_MEAN", payment_delay(), "mean"),
        ("INSTAL_PAYMENT_DELAY_MAX", payment_delay(), "max"),
        ("INSTAL_PAYMENT_RATIO_MEAN", payment_ratio(), "mean"),
        ("INSTAL_AMT_PAYMENT_SUM", _double("AMT_PAYMENT"), "sum"),
    ]


def installment_rollup(installments: DataFrame) -> DataFrame:
    """Lateness, share of each instalment paid (mean of ratios), total paid."""
    return entity_rollup(installments, installment_aggregations())


def pos_cash_rollup(pos_cash: DataFrame) -> DataFrame:
    """Mean days past due and share of months past due (NULL DPD = not due)."""
    return entity_rollup(pos_cash, [
        ("POS_SK_DPD_MEAN", _double("SK_DPD"), "mean"),
        ("POS_DPD_FLAG_MEAN", positive_flag(F.col("SK_DPD").cast("double")), "mean"),
    ])


def credit_card_rollup(credit_card: DataFrame) -> DataFrame:
    """Mean utilisation of the card limit (mean of ratios) and mean balance."""
    return entity_rollup(credit_card, [
        ("CC_UTIL_RATIO_MEAN", smoothed_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"), "mean"),
        ("CC_AMT_BALANCE_MEAN", _double("AMT_BALANCE"), "mean"),
    ])


# History table -> rollup, in the order their columns join the feature matrix.
ROLLUPS = {
    "bureau": bureau_rollup,
    "previous_application": previous_rollup,
    "installments_payments": installment_rollup,
    "pos_cash_balance": pos_cash_rollup,
    "credit_card_balance": credit_card_rollup,
}

# Output columns of each rollup, in order (16 in all).
ROLLUP_COLUMNS = {
    "bureau": ["BUREAU_DAYS_CREDIT_MEAN", "BUREAU_DAYS_CREDIT_MAX",
               "BUREAU_AMT_CREDIT_SUM_MEAN", "BUREAU_AMT_CREDIT_SUM_SUM", "BUREAU_ACTIVE_MEAN"],
    "previous_application": ["PREV_APP_MEAN", "PREV_CREDIT_MEAN", "PREV_APPROVAL_RATE"],
    "installments_payments": ["INSTAL_PAYMENT_DELAY_MEAN", "INSTAL_PAYMENT_DELAY_MAX",
                              "INSTAL_PAYMENT_RATIO_MEAN", "INSTAL_AMT_PAYMENT_SUM"],
    "pos_cash_balance": ["POS_SK_DPD_MEAN", "POS_DPD_FLAG_MEAN"],
    "credit_card_balance": ["CC_UTIL_RATIO_MEAN", "CC_AMT_BALANCE_MEAN"],
}


def history_rollups(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """The five rollups, in feature order, from a catalog of raw tables."""
    missing = [name for name in ROLLUPS if name not in tables]
    if missing:
        raise KeyError("history tables missing: " + ", ".join(missing))
    return [(name, fn(tables[name])) for name, fn in ROLLUPS.items()]


def bureau_month_rollup(bureau: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly history of each applicant's credits at other lenders.

    Months are first summed up per credit, so the join with ``bureau`` moves one
    row per credit. Months of unknown credits and credits without an applicant
    are left out. BB_OVERDUE_RATE is the share of all months with status 1 to 5,
    BB_WORST_STATUS the greatest of the statuses 0 to 5.
    """
    status = F.when(F.col("STATUS").isin(*"012345"), F.col("STATUS").cast("int"))
    credits = months.groupBy("SK_ID_BUREAU").agg(
        F.count("*").alias("n"), F.count_if(status > 0).alias("overdue"), F.max(status).alias("worst"))
    return (bureau.where("SK_ID_CURR is not null").select("SK_ID_BUREAU", "SK_ID_CURR").join(credits, "SK_ID_BUREAU")
            .groupBy(F.col("SK_ID_CURR").cast("long").alias("SK_ID_CURR")).agg(
                F.count("*").alias("BB_CREDIT_COUNT"), F.sum("n").alias("BB_MONTH_COUNT"),
                (F.sum("overdue") / F.sum("n")).alias("BB_OVERDUE_RATE"), F.max("worst").alias("BB_WORST_STATUS")))
