-- One vector per transaction: eight standardized numbers, then 0/1 entries for three categories.
WITH prepared AS (
  SELECT p.*, d.customer_avg_txn, d.days_since_last_txn
  FROM ({prepared_transactions}) p
  JOIN (SELECT DISTINCT txn_id, customer_avg_txn, days_since_last_txn FROM card_txns) d USING (txn_id)),
numbers AS (
  SELECT txn_id, i, CASE WHEN NOT isnan(x) THEN x END AS x
  FROM (SELECT txn_id, unnest(range(8)) AS i,
               unnest([amount, customer_avg_txn, days_since_last_txn::DOUBLE, customer_age::DOUBLE, hour_of_day::DOUBLE,
                       day_of_week::DOUBLE, amount_ratio, is_night::DOUBLE]) AS x FROM prepared)),
filled AS (
  SELECT txn_id, i, coalesce(x, median(x) OVER (PARTITION BY i), 0) AS x FROM numbers),
scaled AS (
  SELECT txn_id, i, CASE WHEN lo = hi THEN 0 ELSE (x - mean) / deviation END AS x
  FROM filled JOIN (SELECT i, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS lo, max(x) AS hi FROM filled GROUP BY i) USING (i)),
vectors AS (SELECT txn_id, list(x ORDER BY i) AS x FROM scaled GROUP BY txn_id),
categories AS (
  SELECT txn_id, unnest(range(3)) AS c, unnest([coalesce(merchant_category, 'unknown'), coalesce(card_type, 'unknown'),
                                               coalesce(location, 'unknown')]) AS v FROM prepared),
places AS (SELECT list([c::VARCHAR, v] ORDER BY c, v) AS known FROM (SELECT DISTINCT c, v FROM categories)),
chosen AS (SELECT txn_id, list([c::VARCHAR, v]) AS own FROM categories GROUP BY txn_id)
SELECT txn_id, list_concat(x, list_transform(known, lambda k: CASE WHEN list_contains(own, k) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)) AS features,
       is_fraud
FROM prepared JOIN vectors USING (txn_id) JOIN chosen USING (txn_id) CROSS JOIN places
