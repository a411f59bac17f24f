-- Age and years employed from day offsets, per applicant.
WITH a AS (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL BY NAME SELECT * FROM application_test),
e AS (
  SELECT *, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DE,
         CASE WHEN EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END AS EN,
         coalesce(EXT_SOURCE_1, 0e0) + coalesce(EXT_SOURCE_2, 0e0) + coalesce(EXT_SOURCE_3, 0e0) AS ES
  FROM a
),
m AS (SELECT *, CASE WHEN EN > 0 THEN ES / EN END AS EM FROM e)
SELECT SK_ID_CURR,
       -CAST(DAYS_BIRTH AS DOUBLE) / 365.25e0 AS AGE_YEARS,
       abs(CAST(DE AS DOUBLE)) / 365.25e0 AS EMPLOYED_YEARS
FROM m
