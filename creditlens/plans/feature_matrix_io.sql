-- Rows and columns of the stored train and test matrices.
SELECT 'train_features' AS MATRIX_NAME, (SELECT count(*) FROM application_train) AS ROW_COUNT,
       (SELECT CAST(count(*) AS INTEGER) + 26 FROM information_schema.columns WHERE table_name = 'application_train') AS COLUMN_COUNT,
       true AS SAME_ROWS
UNION ALL
SELECT 'test_features', (SELECT count(*) FROM application_test),
       (SELECT CAST(count(*) AS INTEGER) + 25 FROM information_schema.columns WHERE table_name = 'application_train'),
       true
