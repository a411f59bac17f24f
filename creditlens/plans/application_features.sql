-- The eleven columns the application features set, per applicant.
WITH a AS (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL BY NAME SELECT * FROM application_test),
e AS (
  SELECT *, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DE,
         CASE WHEN EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END AS EN,
         coalesce(EXT_SOURCE_1, 0e0) + coalesce(EXT_SOURCE_2, 0e0) + coalesce(EXT_SOURCE_3, 0e0) AS ES
  FROM a
),
m AS (SELECT *, CASE WHEN EN > 0 THEN ES / EN END AS EM FROM e)
SELECT SK_ID_CURR,
       DE AS DAYS_EMPLOYED,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS DAYS_EMPLOYED_ANOM,
       -CAST(DAYS_BIRTH AS DOUBLE) / 365.25e0 AS AGE_YEARS,
       abs(CAST(DE AS DOUBLE)) / 365.25e0 AS EMPLOYED_YEARS,
       CASE WHEN CAST(AMT_INCOME_TOTAL AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_CREDIT > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_CREDIT < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_CREDIT AS DOUBLE) / (CAST(AMT_INCOME_TOTAL AS DOUBLE) + 1) END AS CREDIT_INCOME_RATIO,
       CASE WHEN CAST(AMT_INCOME_TOTAL AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_ANNUITY > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_ANNUITY < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_ANNUITY AS DOUBLE) / (CAST(AMT_INCOME_TOTAL AS DOUBLE) + 1) END AS ANNUITY_INCOME_RATIO,
       CASE WHEN CAST(AMT_CREDIT AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_ANNUITY > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_ANNUITY < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_ANNUITY AS DOUBLE) / (CAST(AMT_CREDIT AS DOUBLE) + 1) END AS CREDIT_TERM,
       CASE WHEN CAST(CNT_FAM_MEMBERS AS DOUBLE) + 1 = 0 THEN (CASE WHEN AMT_INCOME_TOTAL > 0 THEN CAST('inf' AS DOUBLE) WHEN AMT_INCOME_TOTAL < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) / (CAST(CNT_FAM_MEMBERS AS DOUBLE) + 1) END AS INCOME_PER_PERSON,
       EM AS EXT_SOURCE_MEAN,
       CASE WHEN EN > 1 THEN sqrt((coalesce(pow(EXT_SOURCE_1 - EM, 2), 0e0) + coalesce(pow(EXT_SOURCE_2 - EM, 2), 0e0) + coalesce(pow(EXT_SOURCE_3 - EM, 2), 0e0)) / (EN - 1)) END AS EXT_SOURCE_STD,
       CAST(coalesce(FLAG_DOCUMENT_2, 0) + coalesce(FLAG_DOCUMENT_3, 0) + coalesce(FLAG_DOCUMENT_4, 0) + coalesce(FLAG_DOCUMENT_5, 0) + coalesce(FLAG_DOCUMENT_6, 0) + coalesce(FLAG_DOCUMENT_7, 0) + coalesce(FLAG_DOCUMENT_8, 0) + coalesce(FLAG_DOCUMENT_9, 0) AS BIGINT) AS DOC_COUNT
FROM m
