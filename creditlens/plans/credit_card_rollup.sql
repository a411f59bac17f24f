-- Per-applicant rollup of credit_card_balance.
SELECT SK_ID_CURR,
       avg(CASE WHEN CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_BALANCE > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_BALANCE < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_BALANCE AS DOUBLE) / (CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) + 1) END) AS CC_UTIL_RATIO_MEAN,
       avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN
FROM credit_card_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
