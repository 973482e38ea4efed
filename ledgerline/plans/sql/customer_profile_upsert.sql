-- One-shot per-customer spending profile over all cleaned transactions.
SELECT customer_id, count(*) AS n_txns, count(amount) AS n_amount, sum(amount) AS total_amount,
       max(amount) AS max_amount, min(event_time) AS first_event, max(event_time) AS last_event,
       arg_max(txn_id, (event_time, txn_id)) FILTER (WHERE event_time IS NOT NULL) AS last_txn_id
FROM ({prepared_transactions}) p
GROUP BY customer_id
