-- Row weight n / (2 x class count).
SELECT SK_ID_CURR, TARGET,
       CAST(count(*) OVER () AS DOUBLE) / (2 * count(*) OVER (PARTITION BY TARGET)) AS WEIGHT
FROM application_train
