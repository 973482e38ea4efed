-- What was known about every customer at the start of each month.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS day),
arrived AS (SELECT txn_id, min(received_at) AS received_at FROM card_txns GROUP BY txn_id),
txns AS (SELECT customer_id, event_time, amount, received_at FROM ({prepared_transactions}) p JOIN arrived USING (txn_id)),
spent AS (
  SELECT customer_id, day, count(*) FILTER (WHERE event_time >= day - INTERVAL 2160 HOURS) AS n,
         sum(amount) FILTER (WHERE event_time >= day - INTERVAL 2160 HOURS) AS spend, max(event_time) AS latest
  FROM txns JOIN days ON received_at < day AND event_time < day GROUP BY ALL),
calls AS (
  SELECT customer_id, day, count(DISTINCT msg_id) AS n FROM support_msgs
  JOIN days ON sent_at < day AND sent_at >= day - INTERVAL 2160 HOURS WHERE channel = 'phone' GROUP BY ALL),
held AS (
  SELECT customer_id, day, count(*) AS n, min(opened_at) AS opened FROM bank_accounts JOIN days ON opened_at < day GROUP BY ALL)
SELECT c.customer_id, d.day AS snapshot_date, coalesce(s.n, 0) AS num_transactions_last_90d,
       coalesce(s.spend, 0) AS spend_last_90d,
       CAST(floor(epoch(d.day - s.latest) / 86400) AS INTEGER) AS days_since_last_txn,
       coalesce(k.n, 0) AS num_support_calls_last_90d, coalesce(h.n, 0) AS num_accounts,
       CAST((SELECT count(*) FROM generate_series(TIMESTAMP '1990-01-01', d.day - INTERVAL 1 MONTH, INTERVAL 1 MONTH) m(start)
             WHERE m.start >= h.opened) AS INTEGER) * CASE WHEN h.opened IS NOT NULL THEN 1 END AS account_age_months
FROM bank_customers c CROSS JOIN days d
LEFT JOIN spent s ON s.customer_id = c.customer_id AND s.day = d.day
LEFT JOIN calls k ON k.customer_id = c.customer_id AND k.day = d.day
LEFT JOIN held h ON h.customer_id = c.customer_id AND h.day = d.day
