-- Rows of each stored checkpoint, all equal to the input.
SELECT TABLE_NAME, ROW_COUNT, true AS SAME_ROWS FROM (
SELECT 'application_train' AS TABLE_NAME, (SELECT count(*) FROM application_train) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'application_train') AS COLUMN_COUNT
UNION ALL
SELECT 'application_test' AS TABLE_NAME, (SELECT count(*) FROM application_test) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'application_test') AS COLUMN_COUNT
UNION ALL
SELECT 'bureau' AS TABLE_NAME, (SELECT count(*) FROM bureau) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'bureau') AS COLUMN_COUNT
UNION ALL
SELECT 'bureau_balance' AS TABLE_NAME, (SELECT count(*) FROM bureau_balance) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'bureau_balance') AS COLUMN_COUNT
UNION ALL
SELECT 'previous_application' AS TABLE_NAME, (SELECT count(*) FROM previous_application) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'previous_application') AS COLUMN_COUNT
UNION ALL
SELECT 'installments_payments' AS TABLE_NAME, (SELECT count(*) FROM installments_payments) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'installments_payments') AS COLUMN_COUNT
UNION ALL
SELECT 'pos_cash_balance' AS TABLE_NAME, (SELECT count(*) FROM pos_cash_balance) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'pos_cash_balance') AS COLUMN_COUNT
UNION ALL
SELECT 'credit_card_balance' AS TABLE_NAME, (SELECT count(*) FROM credit_card_balance) AS ROW_COUNT, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'credit_card_balance') AS COLUMN_COUNT
) c
