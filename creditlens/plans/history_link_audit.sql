WITH links AS (
    SELECT 'bureau' AS TABLE_NAME, 'SK_ID_CURR' AS KEY_COLUMN, SK_ID_CURR AS k FROM bureau
    UNION ALL SELECT 'previous_application', 'SK_ID_CURR', SK_ID_CURR FROM previous_application
    UNION ALL SELECT 'installments_payments', 'SK_ID_CURR', SK_ID_CURR FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', 'SK_ID_CURR', SK_ID_CURR FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'SK_ID_CURR', SK_ID_CURR FROM credit_card_balance
    UNION ALL SELECT 'bureau_balance', 'SK_ID_BUREAU', SK_ID_BUREAU FROM bureau_balance
    UNION ALL SELECT 'installments_payments', 'SK_ID_PREV', SK_ID_PREV FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', 'SK_ID_PREV', SK_ID_PREV FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'SK_ID_PREV', SK_ID_PREV FROM credit_card_balance),
known AS (
    SELECT 'SK_ID_CURR' AS KEY_COLUMN, SK_ID_CURR AS k, true AS found FROM application_train
    UNION SELECT 'SK_ID_CURR', SK_ID_CURR, true FROM application_test
    UNION SELECT 'SK_ID_BUREAU', SK_ID_BUREAU, true FROM bureau
    UNION SELECT 'SK_ID_PREV', SK_ID_PREV, true FROM previous_application)
SELECT TABLE_NAME, KEY_COLUMN, count(*) AS ROW_COUNT, count(*) - count(k) AS NULL_KEY_ROWS,
       count(k) FILTER (found IS NULL) AS UNMATCHED_ROWS,
       count(DISTINCT k) FILTER (found IS NULL) AS UNMATCHED_KEYS
FROM links LEFT JOIN known USING (KEY_COLUMN, k)
GROUP BY ALL
