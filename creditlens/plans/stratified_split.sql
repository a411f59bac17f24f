-- Seeded 80/20 split by hash rank within class, holdout quotas by largest remainder.
WITH t AS (
  SELECT SK_ID_CURR, TARGET,
         row_number() OVER (PARTITION BY TARGET ORDER BY md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), SK_ID_CURR) AS RK
  FROM application_train
),
c AS (SELECT TARGET, count(*) AS NC FROM t GROUP BY TARGET),
q AS (SELECT TARGET, floor(0.2e0 * NC) AS FL, 0.2e0 * NC - floor(0.2e0 * NC) AS FR FROM c),
d AS (SELECT CAST(ceil(0.2e0 * (SELECT sum(NC) FROM c)) AS BIGINT) - CAST(sum(FL) AS BIGINT) AS DEF FROM q),
r AS (SELECT q.*, row_number() OVER (ORDER BY FR DESC, CAST(TARGET AS VARCHAR)) AS RR FROM q),
quota AS (SELECT r.TARGET, r.FL + CASE WHEN r.RR <= d.DEF THEN 1 ELSE 0 END AS QT FROM r, d)
SELECT t.SK_ID_CURR, t.TARGET, t.RK <= quota.QT AS IN_HOLDOUT
FROM t JOIN quota USING (TARGET)
