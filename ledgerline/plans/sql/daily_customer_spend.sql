-- Daily spend per customer with the trailing seven-calendar-day total.
SELECT customer_id, day, n_txns, spend,
       sum(spend) OVER (PARTITION BY customer_id ORDER BY day
                        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS spend_7d
FROM (SELECT customer_id, CAST(event_time AS DATE) AS day, count(*) AS n_txns,
             coalesce(sum(amount), 0) AS spend
      FROM ({prepared_transactions}) p WHERE event_time IS NOT NULL GROUP BY 1, 2)
