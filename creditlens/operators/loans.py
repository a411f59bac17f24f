"""How single earlier loans turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import missing_as_null

LOAN = "SK_ID_PREV"


def earlier_loan_outcomes(previous: DataFrame, installments: DataFrame, pos_cash: DataFrame,
                          credit_card: DataFrame) -> DataFrame:
    """One row for every row of ``previous``, with what was due, paid and late on its loan.

    Payments delivered twice count once and those not yet due are left out.
    Part payments of an instalment share its number; the largest amount that they
    name is what was due. Counts and sums are 0 without payments; WORST_DELAY,
    WORST_DPD and CARD_BALANCE (of the latest month) are null without values.
    Repeats are removed by whole rows and instalments added up before rows meet
    by loan, so a loan with very many payments is spread over all tasks.
    """
    def number(name: str):
        return missing_as_null(F.col(name).cast("double"))

    instalments = (
        installments.where(F.col("DAYS_INSTALMENT") <= 0).distinct().groupBy(LOAN, "NUM_INSTALMENT_NUMBER").agg(
            F.max(number("AMT_INSTALMENT")).alias("DUE"), F.sum(number("AMT_PAYMENT")).alias("PAID"),
            F.max(number("DAYS_ENTRY_PAYMENT") - number("DAYS_INSTALMENT")).alias("DELAY")))
    payments = instalments.groupBy(LOAN).agg(
        F.count("*").alias("INSTALMENTS_DUE"), F.sum("DUE").alias("AMT_DUE"), F.sum("PAID").alias("AMT_PAID"),
        F.max("DELAY").alias("WORST_DELAY"))
    cards = credit_card.select(LOAN, "SK_DPD", F.col("MONTHS_BALANCE").alias("CARD_MONTH"), number("AMT_BALANCE").alias("AMT_BALANCE"))
    balances = pos_cash.select(LOAN, "SK_DPD").unionByName(cards, allowMissingColumns=True).groupBy(LOAN).agg(
        F.max(F.col("SK_DPD").cast("long")).alias("WORST_DPD"), F.max_by("AMT_BALANCE", "CARD_MONTH").alias("CARD_BALANCE"))

    def or_zero(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return (previous.select(F.col(LOAN).cast("long").alias(LOAN), F.col("SK_ID_CURR").cast("long").alias("SK_ID_CURR"))
            .join(payments, LOAN, "left").join(balances, LOAN, "left")
            .select(LOAN, "SK_ID_CURR", or_zero("INSTALMENTS_DUE", "long"), or_zero("AMT_DUE", "double"),
                    or_zero("AMT_PAID", "double"), "WORST_DELAY", "WORST_DPD", "CARD_BALANCE"))
