-- Id checks of application_test and credit_card_balance.
SELECT 'application_test' AS CHECKED, count(*) AS ROW_COUNT, count(DISTINCT SK_ID_CURR) AS DISTINCT_IDS,
       count(*) - count(SK_ID_CURR) AS NULL_IDS,
       (count(*) - count(SK_ID_CURR) = 0 AND count(DISTINCT SK_ID_CURR) = count(*)) AS PASSED
FROM application_test
UNION ALL
SELECT 'credit_card_balance', count(*), count(DISTINCT SK_ID_CURR), count(*) - count(SK_ID_CURR),
       (count(*) - count(SK_ID_CURR) = 0 AND count(DISTINCT SK_ID_CURR) = count(*))
FROM credit_card_balance
