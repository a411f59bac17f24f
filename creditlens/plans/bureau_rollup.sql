-- Per-applicant rollup of bureau.
SELECT SK_ID_CURR,
       avg(CAST(DAYS_CREDIT AS DOUBLE)) AS BUREAU_DAYS_CREDIT_MEAN,
       max(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
       avg(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
       coalesce(sum(AMT_CREDIT_SUM), 0e0) AS BUREAU_AMT_CREDIT_SUM_SUM,
       avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BUREAU_ACTIVE_MEAN
FROM bureau
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
