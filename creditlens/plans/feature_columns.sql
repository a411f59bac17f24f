-- Features of the training matrix in order: application columns, derived, history.
SELECT CAST(row_number() OVER (ORDER BY ORD) AS INTEGER) AS POSITION, FEATURE_NAME
FROM (
  SELECT column_name AS FEATURE_NAME, ordinal_position AS ORD
  FROM information_schema.columns
  WHERE table_name = 'application_train' AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
  UNION ALL
  SELECT * FROM (VALUES
  ('DAYS_EMPLOYED_ANOM', 1000),
  ('AGE_YEARS', 1001),
  ('EMPLOYED_YEARS', 1002),
  ('CREDIT_INCOME_RATIO', 1003),
  ('ANNUITY_INCOME_RATIO', 1004),
  ('CREDIT_TERM', 1005),
  ('INCOME_PER_PERSON', 1006),
  ('EXT_SOURCE_MEAN', 1007),
  ('EXT_SOURCE_STD', 1008),
  ('DOC_COUNT', 1009),
  ('BUREAU_DAYS_CREDIT_MEAN', 1010),
  ('BUREAU_DAYS_CREDIT_MAX', 1011),
  ('BUREAU_AMT_CREDIT_SUM_MEAN', 1012),
  ('BUREAU_AMT_CREDIT_SUM_SUM', 1013),
  ('BUREAU_ACTIVE_MEAN', 1014),
  ('PREV_APP_MEAN', 1015),
  ('PREV_CREDIT_MEAN', 1016),
  ('PREV_APPROVAL_RATE', 1017),
  ('INSTAL_PAYMENT_DELAY_MEAN', 1018),
  ('INSTAL_PAYMENT_DELAY_MAX', 1019),
  ('INSTAL_PAYMENT_RATIO_MEAN', 1020),
  ('INSTAL_AMT_PAYMENT_SUM', 1021),
  ('POS_SK_DPD_MEAN', 1022),
  ('POS_DPD_FLAG_MEAN', 1023),
  ('CC_UTIL_RATIO_MEAN', 1024),
  ('CC_AMT_BALANCE_MEAN', 1025)
  ) v(FEATURE_NAME, ORD)
) f
