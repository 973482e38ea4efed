-- Adjusted Rand index of labelled against extracted intents.
WITH p AS ({intent_pairs}),
cells AS (SELECT count(*) AS n FROM p GROUP BY label, predicted),
rws AS (SELECT count(*) AS n FROM p GROUP BY label),
cls AS (SELECT count(*) AS n FROM p GROUP BY predicted),
t AS (SELECT (SELECT sum(n * (n - 1) / 2.0) FROM cells) AS i,
             (SELECT sum(n * (n - 1) / 2.0) FROM rws) AS a,
             (SELECT sum(n * (n - 1) / 2.0) FROM cls) AS b,
             (SELECT count(*) FROM p) AS nn)
SELECT nn AS n,
       CASE WHEN (a + b) / 2 - a * b / (nn * (nn - 1) / 2.0) = 0 THEN 1.0
            ELSE (i - a * b / (nn * (nn - 1) / 2.0)) / ((a + b) / 2 - a * b / (nn * (nn - 1) / 2.0)) END AS ari
FROM t
