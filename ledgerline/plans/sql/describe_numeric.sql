-- Count, mean, sample deviation, extremes and interpolated quartiles of numeric feed columns.
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (
  UNPIVOT (SELECT CAST(customer_age AS DOUBLE) AS customer_age, customer_avg_txn,
                  CAST(days_since_last_txn AS DOUBLE) AS days_since_last_txn,
                  CAST(frequency_last_7d AS DOUBLE) AS frequency_last_7d, distance_from_home_km,
                  CAST(is_fraud AS DOUBLE) AS is_fraud FROM card_txns)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
GROUP BY column_name
