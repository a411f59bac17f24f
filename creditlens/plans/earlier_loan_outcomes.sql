WITH instalments AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, max(AMT_INSTALMENT) AS due, sum(AMT_PAYMENT) AS paid,
           max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS delay
    FROM (SELECT DISTINCT * FROM installments_payments WHERE DAYS_INSTALMENT <= 0)
    GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER),
payments AS (
    SELECT SK_ID_PREV, count(*) AS n, sum(due) AS due, sum(paid) AS paid, max(delay) AS delay
    FROM instalments GROUP BY SK_ID_PREV),
overdue AS (
    SELECT SK_ID_PREV, max(SK_DPD) AS dpd
    FROM (SELECT SK_ID_PREV, SK_DPD FROM pos_cash_balance UNION ALL SELECT SK_ID_PREV, SK_DPD FROM credit_card_balance)
    GROUP BY SK_ID_PREV),
cards AS (
    SELECT DISTINCT SK_ID_PREV, AMT_BALANCE FROM credit_card_balance c
    WHERE MONTHS_BALANCE = (SELECT max(MONTHS_BALANCE) FROM credit_card_balance l WHERE l.SK_ID_PREV = c.SK_ID_PREV))
SELECT p.SK_ID_PREV, p.SK_ID_CURR, coalesce(n, 0) AS INSTALMENTS_DUE, coalesce(due, 0e0) AS AMT_DUE,
       coalesce(paid, 0e0) AS AMT_PAID, delay AS WORST_DELAY, dpd AS WORST_DPD, AMT_BALANCE AS CARD_BALANCE
FROM previous_application p
LEFT JOIN payments USING (SK_ID_PREV) LEFT JOIN overdue USING (SK_ID_PREV) LEFT JOIN cards USING (SK_ID_PREV)
