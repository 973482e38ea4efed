-- Distinct card-feed rows, cleaned, with per-transaction risk features.
SELECT txn_id, customer_id, amount, merchant_category, card_type, location, is_international,
       customer_age, event_time,
       CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       CAST(isodow(event_time) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN customer_avg_txn <> 0 THEN amount / customer_avg_txn END AS amount_ratio,
       amount - customer_avg_txn AS amount_deviation,
       CASE WHEN hour(event_time) < 6 OR hour(event_time) > 22 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN days_since_last_txn > 30 THEN 1 ELSE 0 END AS long_gap,
       CASE WHEN amount > 1000 THEN 1 ELSE 0 END AS high_amount,
       is_fraud
FROM (
  SELECT d.* EXCLUDE (amount, merchant_category, card_type, location, is_international, customer_age),
         CASE WHEN isnan(n) OR isinf(n) THEN NULL ELSE abs(n) END AS amount,
         CASE WHEN lower(regexp_replace(merchant_category, '^\s+|\s+$', '', 'g')) = 'resturant'
              THEN 'restaurant'
              ELSE lower(regexp_replace(merchant_category, '^\s+|\s+$', '', 'g')) END AS merchant_category,
         lower(regexp_replace(card_type, '^\s+|\s+$', '', 'g')) AS card_type,
         lower(regexp_replace(nullif(location, ''), '^\s+|\s+$', '', 'g')) AS location,
         CASE WHEN lower(regexp_replace(is_international, '^\s+|\s+$', '', 'g')) IN ('true', 'yes', '1') THEN true
              WHEN lower(regexp_replace(is_international, '^\s+|\s+$', '', 'g')) IN ('false', 'no', '0') THEN false
         END AS is_international,
         CASE WHEN customer_age BETWEEN 18 AND 100 THEN customer_age END AS customer_age,
         coalesce(try_strptime(txn_time, '%Y-%m-%d %H:%M:%S'), try_strptime(txn_time, '%m/%d/%Y %H:%M'),
                  try_strptime(txn_time, '%m/%d/%Y'), try_strptime(txn_time, '%d-%b-%Y')) AS event_time
  FROM (
    SELECT *, try_cast(regexp_replace(replace(amount, '$', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS n
    FROM (SELECT DISTINCT * FROM card_txns)
  ) d
)
