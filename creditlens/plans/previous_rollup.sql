-- Per-applicant rollup of previous_application.
SELECT SK_ID_CURR,
       avg(AMT_APPLICATION) AS PREV_APP_MEAN,
       avg(AMT_CREDIT) AS PREV_CREDIT_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS PREV_APPROVAL_RATE
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
