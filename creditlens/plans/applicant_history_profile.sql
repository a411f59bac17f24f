-- The 16 history rollup columns left-joined onto every applicant.
WITH bureau_rollup AS (
SELECT SK_ID_CURR,
       avg(CAST(DAYS_CREDIT AS DOUBLE)) AS BUREAU_DAYS_CREDIT_MEAN,
       max(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
       avg(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
       coalesce(sum(AMT_CREDIT_SUM), 0e0) AS BUREAU_AMT_CREDIT_SUM_SUM,
       avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BUREAU_ACTIVE_MEAN
FROM bureau
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
),
previous_rollup AS (
SELECT SK_ID_CURR,
       avg(AMT_APPLICATION) AS PREV_APP_MEAN,
       avg(AMT_CREDIT) AS PREV_CREDIT_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS PREV_APPROVAL_RATE
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
),
installment_rollup AS (
SELECT SK_ID_CURR,
       avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_PAYMENT_DELAY_MEAN,
       max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INSTAL_PAYMENT_DELAY_MAX,
       avg(CASE WHEN CAST(AMT_INSTALMENT AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_PAYMENT > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_PAYMENT < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_PAYMENT AS DOUBLE) / (CAST(AMT_INSTALMENT AS DOUBLE) + 1) END) AS INSTAL_PAYMENT_RATIO_MEAN,
       coalesce(sum(AMT_PAYMENT), 0e0) AS INSTAL_AMT_PAYMENT_SUM
FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
),
pos_cash_rollup AS (
SELECT SK_ID_CURR,
       avg(CAST(SK_DPD AS DOUBLE)) AS POS_SK_DPD_MEAN,
       avg(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS POS_DPD_FLAG_MEAN
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
),
credit_card_rollup AS (
SELECT SK_ID_CURR,
       avg(CASE WHEN CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_BALANCE > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_BALANCE < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_BALANCE AS DOUBLE) / (CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) + 1) END) AS CC_UTIL_RATIO_MEAN,
       avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN
FROM credit_card_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
),
apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)
SELECT SK_ID_CURR, BUREAU_DAYS_CREDIT_MEAN, BUREAU_DAYS_CREDIT_MAX, BUREAU_AMT_CREDIT_SUM_MEAN, BUREAU_AMT_CREDIT_SUM_SUM, BUREAU_ACTIVE_MEAN, PREV_APP_MEAN, PREV_CREDIT_MEAN, PREV_APPROVAL_RATE, INSTAL_PAYMENT_DELAY_MEAN, INSTAL_PAYMENT_DELAY_MAX, INSTAL_PAYMENT_RATIO_MEAN, INSTAL_AMT_PAYMENT_SUM, POS_SK_DPD_MEAN, POS_DPD_FLAG_MEAN, CC_UTIL_RATIO_MEAN, CC_AMT_BALANCE_MEAN
FROM apps
LEFT JOIN bureau_rollup USING (SK_ID_CURR)
LEFT JOIN previous_rollup USING (SK_ID_CURR)
LEFT JOIN installment_rollup USING (SK_ID_CURR)
LEFT JOIN pos_cash_rollup USING (SK_ID_CURR)
LEFT JOIN credit_card_rollup USING (SK_ID_CURR)
