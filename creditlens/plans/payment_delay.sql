-- Days late and share paid for every instalment payment row.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS PAYMENT_DELAY,
       CASE WHEN CAST(AMT_INSTALMENT AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_PAYMENT > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_PAYMENT < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_PAYMENT AS DOUBLE) / (CAST(AMT_INSTALMENT AS DOUBLE) + 1) END AS PAYMENT_RATIO
FROM installments_payments
