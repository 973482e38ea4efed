-- Rows per raw merchant category and per fraud class.
SELECT 'merchant_category' AS column_name, merchant_category AS value, count(*) AS n
FROM card_txns WHERE merchant_category IS NOT NULL GROUP BY merchant_category
UNION ALL
SELECT 'is_fraud', CAST(is_fraud AS VARCHAR), count(*)
FROM card_txns WHERE is_fraud IS NOT NULL GROUP BY is_fraud
