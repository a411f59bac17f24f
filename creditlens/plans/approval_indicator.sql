-- 1 per earlier application whose status is exactly Approved.
SELECT SK_ID_PREV, SK_ID_CURR, CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END AS APPROVED
FROM previous_application
