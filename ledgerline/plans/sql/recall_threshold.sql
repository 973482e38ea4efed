-- Highest spend-ratio cut-off whose fraud recall is at least 0.8.
WITH p AS ({prepared_transactions}),
f AS (SELECT count(*) AS nf FROM p WHERE is_fraud = 1),
s AS (SELECT DISTINCT amount_ratio AS t FROM p WHERE amount_ratio IS NOT NULL),
r AS (SELECT t, (SELECT count(*) FROM p WHERE is_fraud = 1 AND amount_ratio >= t) * 1.0 / (SELECT nf FROM f) AS recall
      FROM s),
best AS (SELECT max(t) AS threshold FROM r WHERE recall >= 0.8)
SELECT threshold,
       (SELECT count(*) FROM p WHERE is_fraud = 1 AND amount_ratio >= threshold) * 1.0 / (SELECT nf FROM f) AS recall,
       (SELECT count(*) FROM p WHERE is_fraud = 1 AND amount_ratio >= threshold) * 1.0 /
         nullif((SELECT count(*) FROM p WHERE amount_ratio >= threshold), 0) AS precision,
       (SELECT count(*) FROM p WHERE amount_ratio >= threshold) AS flagged
FROM best
