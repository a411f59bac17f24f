-- Bounds and narrowest type of every non-text column of the raw tables.
SELECT 'application_train' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'TARGET' AS COLUMN_NAME, CAST(min(TARGET) AS DOUBLE) AS COLUMN_MIN, CAST(max(TARGET) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(TARGET) IS NULL THEN 'int' WHEN min(TARGET) > -128 AND max(TARGET) < 127 THEN 'tinyint' WHEN min(TARGET) > -32768 AND max(TARGET) < 32767 THEN 'smallint' WHEN min(TARGET) > -2147483648 AND max(TARGET) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'CNT_CHILDREN' AS COLUMN_NAME, CAST(min(CNT_CHILDREN) AS DOUBLE) AS COLUMN_MIN, CAST(max(CNT_CHILDREN) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CNT_CHILDREN) IS NULL THEN 'bigint' WHEN min(CNT_CHILDREN) > -128 AND max(CNT_CHILDREN) < 127 THEN 'tinyint' WHEN min(CNT_CHILDREN) > -32768 AND max(CNT_CHILDREN) < 32767 THEN 'smallint' WHEN min(CNT_CHILDREN) > -2147483648 AND max(CNT_CHILDREN) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'AMT_CREDIT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'AMT_ANNUITY' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'DAYS_BIRTH' AS COLUMN_NAME, CAST(min(DAYS_BIRTH) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_BIRTH) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_BIRTH) IS NULL THEN 'bigint' WHEN min(DAYS_BIRTH) > -128 AND max(DAYS_BIRTH) < 127 THEN 'tinyint' WHEN min(DAYS_BIRTH) > -32768 AND max(DAYS_BIRTH) < 32767 THEN 'smallint' WHEN min(DAYS_BIRTH) > -2147483648 AND max(DAYS_BIRTH) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(min(DAYS_EMPLOYED) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_EMPLOYED) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_EMPLOYED) IS NULL THEN 'bigint' WHEN min(DAYS_EMPLOYED) > -128 AND max(DAYS_EMPLOYED) < 127 THEN 'tinyint' WHEN min(DAYS_EMPLOYED) > -32768 AND max(DAYS_EMPLOYED) < 32767 THEN 'smallint' WHEN min(DAYS_EMPLOYED) > -2147483648 AND max(DAYS_EMPLOYED) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(min(DAYS_ID_PUBLISH) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_ID_PUBLISH) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_ID_PUBLISH) IS NULL THEN 'bigint' WHEN min(DAYS_ID_PUBLISH) > -128 AND max(DAYS_ID_PUBLISH) < 127 THEN 'tinyint' WHEN min(DAYS_ID_PUBLISH) > -32768 AND max(DAYS_ID_PUBLISH) < 32767 THEN 'smallint' WHEN min(DAYS_ID_PUBLISH) > -2147483648 AND max(DAYS_ID_PUBLISH) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'OWN_CAR_AGE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(min(REGION_RATING_CLIENT) AS DOUBLE) AS COLUMN_MIN, CAST(max(REGION_RATING_CLIENT) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(REGION_RATING_CLIENT) IS NULL THEN 'bigint' WHEN min(REGION_RATING_CLIENT) > -128 AND max(REGION_RATING_CLIENT) < 127 THEN 'tinyint' WHEN min(REGION_RATING_CLIENT) > -32768 AND max(REGION_RATING_CLIENT) < 32767 THEN 'smallint' WHEN min(REGION_RATING_CLIENT) > -2147483648 AND max(REGION_RATING_CLIENT) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(min(HOUR_APPR_PROCESS_START) AS DOUBLE) AS COLUMN_MIN, CAST(max(HOUR_APPR_PROCESS_START) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(HOUR_APPR_PROCESS_START) IS NULL THEN 'bigint' WHEN min(HOUR_APPR_PROCESS_START) > -128 AND max(HOUR_APPR_PROCESS_START) < 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) > -32768 AND max(HOUR_APPR_PROCESS_START) < 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) > -2147483648 AND max(HOUR_APPR_PROCESS_START) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'EXT_SOURCE_1' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'EXT_SOURCE_2' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'EXT_SOURCE_3' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_2' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_2) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_2) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_2) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_2) > -128 AND max(FLAG_DOCUMENT_2) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_2) > -32768 AND max(FLAG_DOCUMENT_2) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_2) > -2147483648 AND max(FLAG_DOCUMENT_2) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_3) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_3) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_3) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_3) > -128 AND max(FLAG_DOCUMENT_3) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_3) > -32768 AND max(FLAG_DOCUMENT_3) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_3) > -2147483648 AND max(FLAG_DOCUMENT_3) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_4' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_4) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_4) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_4) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_4) > -128 AND max(FLAG_DOCUMENT_4) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_4) > -32768 AND max(FLAG_DOCUMENT_4) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_4) > -2147483648 AND max(FLAG_DOCUMENT_4) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_5' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_5) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_5) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_5) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_5) > -128 AND max(FLAG_DOCUMENT_5) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_5) > -32768 AND max(FLAG_DOCUMENT_5) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_5) > -2147483648 AND max(FLAG_DOCUMENT_5) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_6' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_6) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_6) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_6) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_6) > -128 AND max(FLAG_DOCUMENT_6) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_6) > -32768 AND max(FLAG_DOCUMENT_6) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_6) > -2147483648 AND max(FLAG_DOCUMENT_6) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_7' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_7) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_7) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_7) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_7) > -128 AND max(FLAG_DOCUMENT_7) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_7) > -32768 AND max(FLAG_DOCUMENT_7) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_7) > -2147483648 AND max(FLAG_DOCUMENT_7) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_8' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_8) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_8) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_8) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_8) > -128 AND max(FLAG_DOCUMENT_8) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_8) > -32768 AND max(FLAG_DOCUMENT_8) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_8) > -2147483648 AND max(FLAG_DOCUMENT_8) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'FLAG_DOCUMENT_9' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_9) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_9) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_9) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_9) > -128 AND max(FLAG_DOCUMENT_9) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_9) > -32768 AND max(FLAG_DOCUMENT_9) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_9) > -2147483648 AND max(FLAG_DOCUMENT_9) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_train' AS TABLE_NAME, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_train
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'CNT_CHILDREN' AS COLUMN_NAME, CAST(min(CNT_CHILDREN) AS DOUBLE) AS COLUMN_MIN, CAST(max(CNT_CHILDREN) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CNT_CHILDREN) IS NULL THEN 'bigint' WHEN min(CNT_CHILDREN) > -128 AND max(CNT_CHILDREN) < 127 THEN 'tinyint' WHEN min(CNT_CHILDREN) > -32768 AND max(CNT_CHILDREN) < 32767 THEN 'smallint' WHEN min(CNT_CHILDREN) > -2147483648 AND max(CNT_CHILDREN) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'AMT_INCOME_TOTAL' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'AMT_CREDIT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'AMT_ANNUITY' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'REGION_POPULATION_RELATIVE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'DAYS_BIRTH' AS COLUMN_NAME, CAST(min(DAYS_BIRTH) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_BIRTH) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_BIRTH) IS NULL THEN 'bigint' WHEN min(DAYS_BIRTH) > -128 AND max(DAYS_BIRTH) < 127 THEN 'tinyint' WHEN min(DAYS_BIRTH) > -32768 AND max(DAYS_BIRTH) < 32767 THEN 'smallint' WHEN min(DAYS_BIRTH) > -2147483648 AND max(DAYS_BIRTH) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'DAYS_EMPLOYED' AS COLUMN_NAME, CAST(min(DAYS_EMPLOYED) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_EMPLOYED) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_EMPLOYED) IS NULL THEN 'bigint' WHEN min(DAYS_EMPLOYED) > -128 AND max(DAYS_EMPLOYED) < 127 THEN 'tinyint' WHEN min(DAYS_EMPLOYED) > -32768 AND max(DAYS_EMPLOYED) < 32767 THEN 'smallint' WHEN min(DAYS_EMPLOYED) > -2147483648 AND max(DAYS_EMPLOYED) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'DAYS_REGISTRATION' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'DAYS_ID_PUBLISH' AS COLUMN_NAME, CAST(min(DAYS_ID_PUBLISH) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_ID_PUBLISH) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_ID_PUBLISH) IS NULL THEN 'bigint' WHEN min(DAYS_ID_PUBLISH) > -128 AND max(DAYS_ID_PUBLISH) < 127 THEN 'tinyint' WHEN min(DAYS_ID_PUBLISH) > -32768 AND max(DAYS_ID_PUBLISH) < 32767 THEN 'smallint' WHEN min(DAYS_ID_PUBLISH) > -2147483648 AND max(DAYS_ID_PUBLISH) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'OWN_CAR_AGE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'CNT_FAM_MEMBERS' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'REGION_RATING_CLIENT' AS COLUMN_NAME, CAST(min(REGION_RATING_CLIENT) AS DOUBLE) AS COLUMN_MIN, CAST(max(REGION_RATING_CLIENT) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(REGION_RATING_CLIENT) IS NULL THEN 'bigint' WHEN min(REGION_RATING_CLIENT) > -128 AND max(REGION_RATING_CLIENT) < 127 THEN 'tinyint' WHEN min(REGION_RATING_CLIENT) > -32768 AND max(REGION_RATING_CLIENT) < 32767 THEN 'smallint' WHEN min(REGION_RATING_CLIENT) > -2147483648 AND max(REGION_RATING_CLIENT) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(min(HOUR_APPR_PROCESS_START) AS DOUBLE) AS COLUMN_MIN, CAST(max(HOUR_APPR_PROCESS_START) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(HOUR_APPR_PROCESS_START) IS NULL THEN 'bigint' WHEN min(HOUR_APPR_PROCESS_START) > -128 AND max(HOUR_APPR_PROCESS_START) < 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) > -32768 AND max(HOUR_APPR_PROCESS_START) < 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) > -2147483648 AND max(HOUR_APPR_PROCESS_START) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'EXT_SOURCE_1' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'EXT_SOURCE_2' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'EXT_SOURCE_3' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_2' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_2) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_2) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_2) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_2) > -128 AND max(FLAG_DOCUMENT_2) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_2) > -32768 AND max(FLAG_DOCUMENT_2) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_2) > -2147483648 AND max(FLAG_DOCUMENT_2) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_3' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_3) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_3) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_3) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_3) > -128 AND max(FLAG_DOCUMENT_3) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_3) > -32768 AND max(FLAG_DOCUMENT_3) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_3) > -2147483648 AND max(FLAG_DOCUMENT_3) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_4' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_4) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_4) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_4) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_4) > -128 AND max(FLAG_DOCUMENT_4) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_4) > -32768 AND max(FLAG_DOCUMENT_4) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_4) > -2147483648 AND max(FLAG_DOCUMENT_4) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_5' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_5) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_5) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_5) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_5) > -128 AND max(FLAG_DOCUMENT_5) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_5) > -32768 AND max(FLAG_DOCUMENT_5) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_5) > -2147483648 AND max(FLAG_DOCUMENT_5) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_6' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_6) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_6) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_6) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_6) > -128 AND max(FLAG_DOCUMENT_6) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_6) > -32768 AND max(FLAG_DOCUMENT_6) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_6) > -2147483648 AND max(FLAG_DOCUMENT_6) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_7' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_7) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_7) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_7) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_7) > -128 AND max(FLAG_DOCUMENT_7) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_7) > -32768 AND max(FLAG_DOCUMENT_7) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_7) > -2147483648 AND max(FLAG_DOCUMENT_7) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_8' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_8) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_8) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_8) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_8) > -128 AND max(FLAG_DOCUMENT_8) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_8) > -32768 AND max(FLAG_DOCUMENT_8) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_8) > -2147483648 AND max(FLAG_DOCUMENT_8) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'FLAG_DOCUMENT_9' AS COLUMN_NAME, CAST(min(FLAG_DOCUMENT_9) AS DOUBLE) AS COLUMN_MIN, CAST(max(FLAG_DOCUMENT_9) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(FLAG_DOCUMENT_9) IS NULL THEN 'bigint' WHEN min(FLAG_DOCUMENT_9) > -128 AND max(FLAG_DOCUMENT_9) < 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_9) > -32768 AND max(FLAG_DOCUMENT_9) < 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_9) > -2147483648 AND max(FLAG_DOCUMENT_9) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'application_test' AS TABLE_NAME, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM application_test
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'SK_ID_BUREAU' AS COLUMN_NAME, CAST(min(SK_ID_BUREAU) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_BUREAU) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_BUREAU) IS NULL THEN 'bigint' WHEN min(SK_ID_BUREAU) > -128 AND max(SK_ID_BUREAU) < 127 THEN 'tinyint' WHEN min(SK_ID_BUREAU) > -32768 AND max(SK_ID_BUREAU) < 32767 THEN 'smallint' WHEN min(SK_ID_BUREAU) > -2147483648 AND max(SK_ID_BUREAU) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'DAYS_CREDIT' AS COLUMN_NAME, CAST(min(DAYS_CREDIT) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_CREDIT) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_CREDIT) IS NULL THEN 'bigint' WHEN min(DAYS_CREDIT) > -128 AND max(DAYS_CREDIT) < 127 THEN 'tinyint' WHEN min(DAYS_CREDIT) > -32768 AND max(DAYS_CREDIT) < 32767 THEN 'smallint' WHEN min(DAYS_CREDIT) > -2147483648 AND max(DAYS_CREDIT) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'CREDIT_DAY_OVERDUE' AS COLUMN_NAME, CAST(min(CREDIT_DAY_OVERDUE) AS DOUBLE) AS COLUMN_MIN, CAST(max(CREDIT_DAY_OVERDUE) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CREDIT_DAY_OVERDUE) IS NULL THEN 'bigint' WHEN min(CREDIT_DAY_OVERDUE) > -128 AND max(CREDIT_DAY_OVERDUE) < 127 THEN 'tinyint' WHEN min(CREDIT_DAY_OVERDUE) > -32768 AND max(CREDIT_DAY_OVERDUE) < 32767 THEN 'smallint' WHEN min(CREDIT_DAY_OVERDUE) > -2147483648 AND max(CREDIT_DAY_OVERDUE) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'DAYS_CREDIT_ENDDATE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'DAYS_ENDDATE_FACT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'AMT_CREDIT_MAX_OVERDUE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'CNT_CREDIT_PROLONG' AS COLUMN_NAME, CAST(min(CNT_CREDIT_PROLONG) AS DOUBLE) AS COLUMN_MIN, CAST(max(CNT_CREDIT_PROLONG) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CNT_CREDIT_PROLONG) IS NULL THEN 'bigint' WHEN min(CNT_CREDIT_PROLONG) > -128 AND max(CNT_CREDIT_PROLONG) < 127 THEN 'tinyint' WHEN min(CNT_CREDIT_PROLONG) > -32768 AND max(CNT_CREDIT_PROLONG) < 32767 THEN 'smallint' WHEN min(CNT_CREDIT_PROLONG) > -2147483648 AND max(CNT_CREDIT_PROLONG) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'AMT_CREDIT_SUM' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'AMT_CREDIT_SUM_DEBT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'AMT_CREDIT_SUM_OVERDUE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'DAYS_CREDIT_UPDATE' AS COLUMN_NAME, CAST(min(DAYS_CREDIT_UPDATE) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_CREDIT_UPDATE) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_CREDIT_UPDATE) IS NULL THEN 'bigint' WHEN min(DAYS_CREDIT_UPDATE) > -128 AND max(DAYS_CREDIT_UPDATE) < 127 THEN 'tinyint' WHEN min(DAYS_CREDIT_UPDATE) > -32768 AND max(DAYS_CREDIT_UPDATE) < 32767 THEN 'smallint' WHEN min(DAYS_CREDIT_UPDATE) > -2147483648 AND max(DAYS_CREDIT_UPDATE) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau' AS TABLE_NAME, 'AMT_ANNUITY' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM bureau
UNION ALL
SELECT 'bureau_balance' AS TABLE_NAME, 'SK_ID_BUREAU' AS COLUMN_NAME, CAST(min(SK_ID_BUREAU) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_BUREAU) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_BUREAU) IS NULL THEN 'bigint' WHEN min(SK_ID_BUREAU) > -128 AND max(SK_ID_BUREAU) < 127 THEN 'tinyint' WHEN min(SK_ID_BUREAU) > -32768 AND max(SK_ID_BUREAU) < 32767 THEN 'smallint' WHEN min(SK_ID_BUREAU) > -2147483648 AND max(SK_ID_BUREAU) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS TABLE_NAME, 'MONTHS_BALANCE' AS COLUMN_NAME, CAST(min(MONTHS_BALANCE) AS DOUBLE) AS COLUMN_MIN, CAST(max(MONTHS_BALANCE) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(MONTHS_BALANCE) IS NULL THEN 'bigint' WHEN min(MONTHS_BALANCE) > -128 AND max(MONTHS_BALANCE) < 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) > -32768 AND max(MONTHS_BALANCE) < 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) > -2147483648 AND max(MONTHS_BALANCE) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'SK_ID_PREV' AS COLUMN_NAME, CAST(min(SK_ID_PREV) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_PREV) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_PREV) IS NULL THEN 'bigint' WHEN min(SK_ID_PREV) > -128 AND max(SK_ID_PREV) < 127 THEN 'tinyint' WHEN min(SK_ID_PREV) > -32768 AND max(SK_ID_PREV) < 32767 THEN 'smallint' WHEN min(SK_ID_PREV) > -2147483648 AND max(SK_ID_PREV) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'AMT_ANNUITY' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'AMT_APPLICATION' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'AMT_CREDIT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'AMT_DOWN_PAYMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'AMT_GOODS_PRICE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'HOUR_APPR_PROCESS_START' AS COLUMN_NAME, CAST(min(HOUR_APPR_PROCESS_START) AS DOUBLE) AS COLUMN_MIN, CAST(max(HOUR_APPR_PROCESS_START) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(HOUR_APPR_PROCESS_START) IS NULL THEN 'bigint' WHEN min(HOUR_APPR_PROCESS_START) > -128 AND max(HOUR_APPR_PROCESS_START) < 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) > -32768 AND max(HOUR_APPR_PROCESS_START) < 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) > -2147483648 AND max(HOUR_APPR_PROCESS_START) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'DAYS_DECISION' AS COLUMN_NAME, CAST(min(DAYS_DECISION) AS DOUBLE) AS COLUMN_MIN, CAST(max(DAYS_DECISION) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(DAYS_DECISION) IS NULL THEN 'bigint' WHEN min(DAYS_DECISION) > -128 AND max(DAYS_DECISION) < 127 THEN 'tinyint' WHEN min(DAYS_DECISION) > -32768 AND max(DAYS_DECISION) < 32767 THEN 'smallint' WHEN min(DAYS_DECISION) > -2147483648 AND max(DAYS_DECISION) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'CNT_PAYMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'DAYS_FIRST_DUE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, 'DAYS_TERMINATION' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM previous_application
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'SK_ID_PREV' AS COLUMN_NAME, CAST(min(SK_ID_PREV) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_PREV) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_PREV) IS NULL THEN 'bigint' WHEN min(SK_ID_PREV) > -128 AND max(SK_ID_PREV) < 127 THEN 'tinyint' WHEN min(SK_ID_PREV) > -32768 AND max(SK_ID_PREV) < 32767 THEN 'smallint' WHEN min(SK_ID_PREV) > -2147483648 AND max(SK_ID_PREV) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'NUM_INSTALMENT_VERSION' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'NUM_INSTALMENT_NUMBER' AS COLUMN_NAME, CAST(min(NUM_INSTALMENT_NUMBER) AS DOUBLE) AS COLUMN_MIN, CAST(max(NUM_INSTALMENT_NUMBER) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(NUM_INSTALMENT_NUMBER) IS NULL THEN 'bigint' WHEN min(NUM_INSTALMENT_NUMBER) > -128 AND max(NUM_INSTALMENT_NUMBER) < 127 THEN 'tinyint' WHEN min(NUM_INSTALMENT_NUMBER) > -32768 AND max(NUM_INSTALMENT_NUMBER) < 32767 THEN 'smallint' WHEN min(NUM_INSTALMENT_NUMBER) > -2147483648 AND max(NUM_INSTALMENT_NUMBER) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'DAYS_INSTALMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'DAYS_ENTRY_PAYMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'AMT_INSTALMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, 'AMT_PAYMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM installments_payments
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'SK_ID_PREV' AS COLUMN_NAME, CAST(min(SK_ID_PREV) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_PREV) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_PREV) IS NULL THEN 'bigint' WHEN min(SK_ID_PREV) > -128 AND max(SK_ID_PREV) < 127 THEN 'tinyint' WHEN min(SK_ID_PREV) > -32768 AND max(SK_ID_PREV) < 32767 THEN 'smallint' WHEN min(SK_ID_PREV) > -2147483648 AND max(SK_ID_PREV) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'MONTHS_BALANCE' AS COLUMN_NAME, CAST(min(MONTHS_BALANCE) AS DOUBLE) AS COLUMN_MIN, CAST(max(MONTHS_BALANCE) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(MONTHS_BALANCE) IS NULL THEN 'bigint' WHEN min(MONTHS_BALANCE) > -128 AND max(MONTHS_BALANCE) < 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) > -32768 AND max(MONTHS_BALANCE) < 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) > -2147483648 AND max(MONTHS_BALANCE) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'CNT_INSTALMENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'CNT_INSTALMENT_FUTURE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'SK_DPD' AS COLUMN_NAME, CAST(min(SK_DPD) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_DPD) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_DPD) IS NULL THEN 'bigint' WHEN min(SK_DPD) > -128 AND max(SK_DPD) < 127 THEN 'tinyint' WHEN min(SK_DPD) > -32768 AND max(SK_DPD) < 32767 THEN 'smallint' WHEN min(SK_DPD) > -2147483648 AND max(SK_DPD) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, 'SK_DPD_DEF' AS COLUMN_NAME, CAST(min(SK_DPD_DEF) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_DPD_DEF) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_DPD_DEF) IS NULL THEN 'bigint' WHEN min(SK_DPD_DEF) > -128 AND max(SK_DPD_DEF) < 127 THEN 'tinyint' WHEN min(SK_DPD_DEF) > -32768 AND max(SK_DPD_DEF) < 32767 THEN 'smallint' WHEN min(SK_DPD_DEF) > -2147483648 AND max(SK_DPD_DEF) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'SK_ID_PREV' AS COLUMN_NAME, CAST(min(SK_ID_PREV) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_PREV) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_PREV) IS NULL THEN 'bigint' WHEN min(SK_ID_PREV) > -128 AND max(SK_ID_PREV) < 127 THEN 'tinyint' WHEN min(SK_ID_PREV) > -32768 AND max(SK_ID_PREV) < 32767 THEN 'smallint' WHEN min(SK_ID_PREV) > -2147483648 AND max(SK_ID_PREV) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'SK_ID_CURR' AS COLUMN_NAME, CAST(min(SK_ID_CURR) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_ID_CURR) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_ID_CURR) IS NULL THEN 'bigint' WHEN min(SK_ID_CURR) > -128 AND max(SK_ID_CURR) < 127 THEN 'tinyint' WHEN min(SK_ID_CURR) > -32768 AND max(SK_ID_CURR) < 32767 THEN 'smallint' WHEN min(SK_ID_CURR) > -2147483648 AND max(SK_ID_CURR) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'MONTHS_BALANCE' AS COLUMN_NAME, CAST(min(MONTHS_BALANCE) AS DOUBLE) AS COLUMN_MIN, CAST(max(MONTHS_BALANCE) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(MONTHS_BALANCE) IS NULL THEN 'bigint' WHEN min(MONTHS_BALANCE) > -128 AND max(MONTHS_BALANCE) < 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) > -32768 AND max(MONTHS_BALANCE) < 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) > -2147483648 AND max(MONTHS_BALANCE) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_BALANCE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_CREDIT_LIMIT_ACTUAL' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_DRAWINGS_ATM_CURRENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_DRAWINGS_CURRENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_INST_MIN_REGULARITY' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_PAYMENT_CURRENT' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'AMT_TOTAL_RECEIVABLE' AS COLUMN_NAME, CAST(min(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) AS DOUBLE) AS COLUMN_MIN, CAST(max(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) IS NULL THEN 'double' WHEN min(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) > -3.4028234663852886e38 AND max(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'CNT_DRAWINGS_CURRENT' AS COLUMN_NAME, CAST(min(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS COLUMN_MIN, CAST(max(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(CNT_DRAWINGS_CURRENT) IS NULL THEN 'bigint' WHEN min(CNT_DRAWINGS_CURRENT) > -128 AND max(CNT_DRAWINGS_CURRENT) < 127 THEN 'tinyint' WHEN min(CNT_DRAWINGS_CURRENT) > -32768 AND max(CNT_DRAWINGS_CURRENT) < 32767 THEN 'smallint' WHEN min(CNT_DRAWINGS_CURRENT) > -2147483648 AND max(CNT_DRAWINGS_CURRENT) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'SK_DPD' AS COLUMN_NAME, CAST(min(SK_DPD) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_DPD) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_DPD) IS NULL THEN 'bigint' WHEN min(SK_DPD) > -128 AND max(SK_DPD) < 127 THEN 'tinyint' WHEN min(SK_DPD) > -32768 AND max(SK_DPD) < 32767 THEN 'smallint' WHEN min(SK_DPD) > -2147483648 AND max(SK_DPD) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, 'SK_DPD_DEF' AS COLUMN_NAME, CAST(min(SK_DPD_DEF) AS DOUBLE) AS COLUMN_MIN, CAST(max(SK_DPD_DEF) AS DOUBLE) AS COLUMN_MAX, CASE WHEN min(SK_DPD_DEF) IS NULL THEN 'bigint' WHEN min(SK_DPD_DEF) > -128 AND max(SK_DPD_DEF) < 127 THEN 'tinyint' WHEN min(SK_DPD_DEF) > -32768 AND max(SK_DPD_DEF) < 32767 THEN 'smallint' WHEN min(SK_DPD_DEF) > -2147483648 AND max(SK_DPD_DEF) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROWED_TYPE FROM credit_card_balance
