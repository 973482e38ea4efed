-- Rows per fraud class and the positive-class weight negatives / positives.
SELECT is_fraud, n,
       CASE WHEN is_fraud = 1 THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns) WHERE is_fraud = 0) * 1.0 / n
            ELSE 1.0 END AS weight
FROM (SELECT is_fraud, count(*) AS n FROM (SELECT DISTINCT * FROM card_txns) GROUP BY is_fraud)
