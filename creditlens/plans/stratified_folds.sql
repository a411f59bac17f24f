-- Five seeded folds: (hash rank within class - 1) mod 5 + 1.
WITH t AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) AS RK
  FROM application_train
)
SELECT SK_ID_CURR, TARGET, CAST((RK - 1) % 5 + 1 AS INTEGER) AS FOLD FROM t
