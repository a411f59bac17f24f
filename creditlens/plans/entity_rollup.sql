-- Per-applicant rollup of credit_card_balance.
SELECT SK_ID_CURR,
       avg(AMT_PAYMENT_CURRENT) AS PAYMENT_CURRENT_MEAN,
       max(AMT_PAYMENT_CURRENT) AS PAYMENT_CURRENT_MAX,
       coalesce(sum(AMT_PAYMENT_CURRENT), 0e0) AS PAYMENT_CURRENT_SUM,
       count(*) AS PAYMENT_ROWS
FROM credit_card_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
