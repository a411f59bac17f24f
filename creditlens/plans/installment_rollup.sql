-- Per-applicant rollup of installments_payments.
SELECT SK_ID_CURR,
       avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_PAYMENT_DELAY_MEAN,
       max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_PAYMENT_DELAY_MAX,
       avg(CASE WHEN CAST(AMT_INSTALMENT AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_PAYMENT > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_PAYMENT < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_PAYMENT AS DOUBLE) / (CAST(AMT_INSTALMENT AS DOUBLE) + 1) END) AS INSTAL_PAYMENT_RATIO_MEAN,
       coalesce(sum(AMT_PAYMENT), 0e0) AS INSTAL_AMT_PAYMENT_SUM
FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
