-- 1 per bureau credit whose status is exactly Active.
SELECT SK_ID_BUREAU, SK_ID_CURR, CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END AS CREDIT_ACTIVE_BIN
FROM bureau
