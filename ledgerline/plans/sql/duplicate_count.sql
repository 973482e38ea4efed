-- Rows, distinct rows and exact repeats of the raw card feed.
SELECT n_rows, n_distinct, n_rows - n_distinct AS duplicates
FROM (SELECT (SELECT count(*) FROM card_txns) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS n_distinct)
