-- Per-applicant rollup of pos_cash_balance.
SELECT SK_ID_CURR,
       avg(CAST(SK_DPD AS DOUBLE)) AS POS_SK_DPD_MEAN,
       avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS POS_DPD_FLAG_MEAN
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
