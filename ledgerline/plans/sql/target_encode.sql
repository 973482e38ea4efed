-- Each merchant's fraud rate over the seeded 75% training share.
WITH r AS (
  SELECT merchant, is_fraud,
         CAST(('0x' || substr(md5('42:' || txn_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.75 AS train
  FROM (SELECT DISTINCT * FROM card_txns))
SELECT merchant, count(*) FILTER (WHERE train) AS n_train,
       coalesce(avg(is_fraud) FILTER (WHERE train), (SELECT avg(is_fraud) FROM r WHERE train)) AS encoding
FROM r GROUP BY merchant
