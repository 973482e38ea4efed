-- Rows per arrival date and those that arrived more than a day after they happened.
SELECT CAST(c.received_at AS DATE) AS arrival_day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(c.received_at) - epoch_us(p.event_time) > 86400000000) AS n_late,
       max((epoch_us(c.received_at) - epoch_us(p.event_time)) / 3600000000.0) AS max_delay_hours
FROM ({prepared_transactions}) p JOIN (SELECT DISTINCT txn_id, received_at FROM card_txns) c USING (txn_id)
WHERE p.event_time IS NOT NULL
GROUP BY 1
