-- Channel preference filled with its most frequent value; province filled with 'unknown'.
WITH c AS (SELECT customer_id, lower(regexp_replace(channel_preference, '^\s+|\s+$', '', 'g')) AS ch, province
           FROM bank_customers),
mode AS (SELECT ch FROM c WHERE ch IS NOT NULL GROUP BY ch ORDER BY count(*) DESC, ch COLLATE "C" LIMIT 1)
SELECT customer_id, coalesce(ch, (SELECT ch FROM mode)) AS channel_preference,
       coalesce(province, 'unknown') AS province FROM c
