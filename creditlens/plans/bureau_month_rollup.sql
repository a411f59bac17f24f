SELECT b.SK_ID_CURR, count(DISTINCT m.SK_ID_BUREAU) AS BB_CREDIT_COUNT, count(*) AS BB_MONTH_COUNT,
       avg(CASE WHEN m.STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS BB_OVERDUE_RATE,
       max(CASE WHEN m.STATUS IN ('0', '1', '2', '3', '4', '5') THEN CAST(m.STATUS AS INTEGER) END) AS BB_WORST_STATUS
FROM bureau b JOIN bureau_balance m USING (SK_ID_BUREAU)
WHERE b.SK_ID_CURR IS NOT NULL
GROUP BY b.SK_ID_CURR
