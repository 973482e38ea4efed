-- Accuracy and macro F1 of extracted intents against labels.
WITH p AS ({intent_pairs}),
c AS (SELECT label AS cls FROM p UNION SELECT predicted FROM p),
s AS (
  SELECT cls,
         (SELECT count(*) FROM p WHERE label = cls AND predicted = cls) AS tp,
         (SELECT count(*) FROM p WHERE label = cls) AS sup,
         (SELECT count(*) FROM p WHERE predicted = cls) AS pred
  FROM c),
f AS (
  SELECT cls, CASE WHEN pred > 0 THEN tp * 1.0 / pred ELSE 0 END AS pr,
              CASE WHEN sup > 0 THEN tp * 1.0 / sup ELSE 0 END AS rc FROM s)
SELECT (SELECT count(*) FROM p) AS n,
       (SELECT avg(CASE WHEN label = predicted THEN 1.0 ELSE 0 END) FROM p) AS accuracy,
       avg(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) AS macro_f1
FROM f
