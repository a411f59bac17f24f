-- Every text column of both application tables replaced by its pooled code.
WITH vocab AS (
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
), a AS (
  SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE FROM application_test
)
SELECT a.SK_ID_CURR,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'NAME_CONTRACT_TYPE' AND v.VALUE = coalesce(a.NAME_CONTRACT_TYPE, 'None')) AS NAME_CONTRACT_TYPE,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'CODE_GENDER' AND v.VALUE = coalesce(a.CODE_GENDER, 'None')) AS CODE_GENDER,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'FLAG_OWN_CAR' AND v.VALUE = coalesce(a.FLAG_OWN_CAR, 'None')) AS FLAG_OWN_CAR,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'FLAG_OWN_REALTY' AND v.VALUE = coalesce(a.FLAG_OWN_REALTY, 'None')) AS FLAG_OWN_REALTY,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'NAME_TYPE_SUITE' AND v.VALUE = coalesce(a.NAME_TYPE_SUITE, 'None')) AS NAME_TYPE_SUITE,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'NAME_INCOME_TYPE' AND v.VALUE = coalesce(a.NAME_INCOME_TYPE, 'None')) AS NAME_INCOME_TYPE,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'NAME_EDUCATION_TYPE' AND v.VALUE = coalesce(a.NAME_EDUCATION_TYPE, 'None')) AS NAME_EDUCATION_TYPE,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'NAME_FAMILY_STATUS' AND v.VALUE = coalesce(a.NAME_FAMILY_STATUS, 'None')) AS NAME_FAMILY_STATUS,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'NAME_HOUSING_TYPE' AND v.VALUE = coalesce(a.NAME_HOUSING_TYPE, 'None')) AS NAME_HOUSING_TYPE,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'OCCUPATION_TYPE' AND v.VALUE = coalesce(a.OCCUPATION_TYPE, 'None')) AS OCCUPATION_TYPE,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'WEEKDAY_APPR_PROCESS_START' AND v.VALUE = coalesce(a.WEEKDAY_APPR_PROCESS_START, 'None')) AS WEEKDAY_APPR_PROCESS_START,
       (SELECT CODE FROM vocab v WHERE v.COLUMN_NAME = 'ORGANIZATION_TYPE' AND v.VALUE = coalesce(a.ORGANIZATION_TYPE, 'None')) AS ORGANIZATION_TYPE
FROM a
