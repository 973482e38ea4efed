-- Night-time, high-value and unusually large transactions per cleaned merchant category.
SELECT merchant_category, count(*) AS n_txns,
       count(*) FILTER (WHERE is_night = 1) AS night_txns,
       count(*) FILTER (WHERE amount > 1000) AS high_value_txns,
       count(*) FILTER (WHERE amount_ratio >= 5) AS unusual_txns,
       sum(amount) AS total_amount
FROM ({prepared_transactions}) p
GROUP BY merchant_category
