-- Unit-length TF-IDF of test messages over the training vocabulary.
WITH m AS (SELECT DISTINCT * FROM support_msgs),
tok AS (SELECT msg_id, split, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM m),
n AS (SELECT count(*) AS n FROM m WHERE split = 'train'),
dfs AS (SELECT term, count(DISTINCT msg_id) AS df FROM tok WHERE split = 'train' GROUP BY term),
w AS (SELECT t.msg_id, t.term, count(*) * (ln((1 + (SELECT n FROM n)) / (1 + d.df)) + 1) AS w
      FROM tok t JOIN dfs d USING (term) WHERE t.split = 'test' GROUP BY t.msg_id, t.term, d.df)
SELECT msg_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY msg_id)) AS weight FROM w
