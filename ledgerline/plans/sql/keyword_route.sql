-- Transaction lookup or FAQ search per message, by substring keywords.
SELECT msg_id, CASE WHEN contains(lower(text), 'transaction') OR contains(lower(text), 'balance')
                         OR contains(lower(text), 'payment') THEN 'transactions' ELSE 'faq' END AS route
FROM (SELECT DISTINCT * FROM support_msgs)
