-- Ten most characteristic terms per intent by class-based TF-IDF.
WITH m AS (SELECT DISTINCT * FROM support_msgs WHERE intent IS NOT NULL),
tok AS (SELECT intent AS topic, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM m),
c AS (SELECT topic, term, count(*) AS cnt FROM tok GROUP BY ALL),
tt AS (SELECT topic, sum(cnt) AS tot FROM c GROUP BY topic),
ft AS (SELECT term, sum(cnt) AS f FROM c GROUP BY term),
a AS (SELECT avg(tot) AS a FROM tt),
w AS (SELECT c.topic, c.term, (c.cnt * 1.0 / tt.tot) * ln(1 + (SELECT a FROM a) / ft.f) AS weight
      FROM c JOIN tt USING (topic) JOIN ft USING (term))
SELECT topic, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term COLLATE "C") AS rank FROM w)
WHERE rank <= 10
