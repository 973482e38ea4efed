-- Ticket-extraction prompt per distinct message text with its message count.
SELECT text,
       'You are a helpful banking assistant. Go through the customer issue ' || text ||
       ' and extract the following information. Return ONLY a valid JSON {"intent": "", "priority": "", "department": ""}' AS prompt,
       count(DISTINCT msg_id) AS n_msgs
FROM support_msgs WHERE text IS NOT NULL GROUP BY text
