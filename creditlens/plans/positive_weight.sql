-- Negatives, positives and their ratio over all training rows.
SELECT count(*) FILTER (WHERE TARGET = 0) AS NEGATIVES, count(*) FILTER (WHERE TARGET = 1) AS POSITIVES,
       CAST(count(*) FILTER (WHERE TARGET = 0) AS DOUBLE) / count(*) FILTER (WHERE TARGET = 1) AS POSITIVE_WEIGHT
FROM application_train
