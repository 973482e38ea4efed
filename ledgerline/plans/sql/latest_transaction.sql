-- The newest dated transaction of the feed.
SELECT txn_id, customer_id, event_time, amount FROM ({prepared_transactions}) p
WHERE event_time IS NOT NULL ORDER BY event_time DESC, txn_id DESC LIMIT 1
