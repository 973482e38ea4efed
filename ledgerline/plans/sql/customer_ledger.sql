-- Transactions joined to their account and the account's owner.
SELECT t.txn_id, t.account_id, a.customer_id AS account_customer_id, t.customer_id AS txn_customer_id,
       a.account_type, c.full_name, t.amount, t.received_at
FROM (SELECT DISTINCT * FROM card_txns) t
JOIN bank_accounts a ON t.account_id = a.account_id
JOIN bank_customers c ON a.customer_id = c.customer_id
