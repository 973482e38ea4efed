-- Each transaction with its customer's spending strictly before it.
WITH prepared AS ({prepared_transactions}),
timed AS (SELECT txn_id, customer_id, event_time, amount FROM prepared WHERE event_time IS NOT NULL)
SELECT txn_id, customer_id, event_time,
       avg(amount) OVER earlier AS customer_avg_txn,
       avg(amount) OVER month AS avg_txn_amount_30d,
       count(*) OVER week AS frequency_last_7d,
       CAST(floor(epoch(event_time - max(event_time) OVER earlier) / 86400) AS INTEGER) AS days_since_last_txn
FROM timed
WINDOW earlier AS (PARTITION BY customer_id ORDER BY event_time
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       month AS (PARTITION BY customer_id ORDER BY event_time
                 RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       week AS (PARTITION BY customer_id ORDER BY event_time
                RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP)
UNION ALL
SELECT txn_id, customer_id, event_time, NULL, NULL, 0, NULL FROM prepared WHERE event_time IS NULL
