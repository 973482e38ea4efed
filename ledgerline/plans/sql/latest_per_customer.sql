-- Each customer's latest dated transaction, ties to the greatest txn_id.
SELECT customer_id, txn_id, event_time, amount, merchant_category, flag_reason FROM (
  SELECT p.*, c.flag_reason,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.event_time DESC, p.txn_id DESC) AS rn
  FROM ({prepared_transactions}) p JOIN (SELECT DISTINCT txn_id, flag_reason FROM card_txns) c USING (txn_id)
  WHERE p.event_time IS NOT NULL)
WHERE rn = 1
