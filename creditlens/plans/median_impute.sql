-- Exact interpolated median and present count of each numeric training column.
SELECT COLUMN_NAME, median(VALUE) AS MEDIAN, count(VALUE) AS PRESENT_COUNT
FROM (
  SELECT 'CNT_CHILDREN' AS COLUMN_NAME, CAST(CNT_CHILDREN AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'AMT_CREDIT' AS COLUMN_NAME, CAST(AMT_CREDIT AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'AMT_ANNUITY' AS COLUMN_NAME, CAST(AMT_ANNUITY AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(AMT_GOODS_PRICE AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'DAYS_BIRTH' AS COLUMN_NAME, CAST(DAYS_BIRTH AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(DAYS_EMPLOYED AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(DAYS_REGISTRATION AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'OWN_CAR_AGE' AS COLUMN_NAME, CAST(OWN_CAR_AGE AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(REGION_RATING_CLIENT AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_1' AS COLUMN_NAME, CAST(EXT_SOURCE_1 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_2' AS COLUMN_NAME, CAST(EXT_SOURCE_2 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'EXT_SOURCE_3' AS COLUMN_NAME, CAST(EXT_SOURCE_3 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_2' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_4' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_4 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_5' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_5 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_6' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_7' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_7 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_8' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'FLAG_DOCUMENT_9' AS COLUMN_NAME, CAST(FLAG_DOCUMENT_9 AS DOUBLE) AS VALUE FROM application_train
  UNION ALL
  SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS VALUE FROM application_train
) l
WHERE NOT isnan(VALUE)
GROUP BY COLUMN_NAME
