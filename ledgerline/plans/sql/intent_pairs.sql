-- Labelled message intents paired with model-extracted ticket intents.
SELECT m.intent AS label, t.intent AS predicted
FROM ({ticket_extraction}) t
JOIN (SELECT DISTINCT * FROM support_msgs) m ON t.request_key = CAST(m.msg_id AS VARCHAR)
WHERE t.status = 'parsed' AND t.intent IS NOT NULL AND m.intent IS NOT NULL
