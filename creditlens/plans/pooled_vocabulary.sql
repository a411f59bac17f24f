-- Code of each distinct text value per column, over train and test, NULL as 'None'.
SELECT COLUMN_NAME, VALUE,
       CAST(row_number() OVER (PARTITION BY COLUMN_NAME ORDER BY VALUE) - 1 AS INTEGER) AS CODE
FROM (
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, coalesce(NAME_CONTRACT_TYPE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'NAME_CONTRACT_TYPE' AS COLUMN_NAME, coalesce(NAME_CONTRACT_TYPE, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'CODE_GENDER' AS COLUMN_NAME, coalesce(CODE_GENDER, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'CODE_GENDER' AS COLUMN_NAME, coalesce(CODE_GENDER, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME, coalesce(FLAG_OWN_CAR, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'FLAG_OWN_CAR' AS COLUMN_NAME, coalesce(FLAG_OWN_CAR, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME, coalesce(FLAG_OWN_REALTY, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'FLAG_OWN_REALTY' AS COLUMN_NAME, coalesce(FLAG_OWN_REALTY, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, coalesce(NAME_TYPE_SUITE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'NAME_TYPE_SUITE' AS COLUMN_NAME, coalesce(NAME_TYPE_SUITE, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, coalesce(NAME_INCOME_TYPE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'NAME_INCOME_TYPE' AS COLUMN_NAME, coalesce(NAME_INCOME_TYPE, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, coalesce(NAME_EDUCATION_TYPE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'NAME_EDUCATION_TYPE' AS COLUMN_NAME, coalesce(NAME_EDUCATION_TYPE, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, coalesce(NAME_FAMILY_STATUS, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'NAME_FAMILY_STATUS' AS COLUMN_NAME, coalesce(NAME_FAMILY_STATUS, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, coalesce(NAME_HOUSING_TYPE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'NAME_HOUSING_TYPE' AS COLUMN_NAME, coalesce(NAME_HOUSING_TYPE, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, coalesce(OCCUPATION_TYPE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'OCCUPATION_TYPE' AS COLUMN_NAME, coalesce(OCCUPATION_TYPE, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, coalesce(WEEKDAY_APPR_PROCESS_START, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'WEEKDAY_APPR_PROCESS_START' AS COLUMN_NAME, coalesce(WEEKDAY_APPR_PROCESS_START, 'None') AS VALUE FROM application_test
  UNION
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, coalesce(ORGANIZATION_TYPE, 'None') AS VALUE FROM application_train
  UNION
  SELECT 'ORGANIZATION_TYPE' AS COLUMN_NAME, coalesce(ORGANIZATION_TYPE, 'None') AS VALUE FROM application_test
) v
