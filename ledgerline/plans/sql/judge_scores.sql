-- Pass and unparsed rates of 0/1 judge replies per model.
WITH r AS (
  SELECT model, regexp_replace(raw_reply, '^\s+|\s+$', '', 'g') AS t FROM model_replies WHERE task = 'judge'),
s AS (
  SELECT model,
         CASE WHEN t = '1' THEN 1 WHEN t = '0' THEN 0
              WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT'
                   AND json_type(t, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND CAST(t ->> '$.score' AS DOUBLE) IN (0, 1)
              THEN CAST(CAST(t ->> '$.score' AS DOUBLE) AS INTEGER) END AS score
  FROM r)
SELECT model, count(*) AS judged, avg(score) AS pass_rate,
       count(*) FILTER (WHERE score IS NULL) * 1.0 / count(*) AS unparsed_rate
FROM s GROUP BY model
