-- Read-only screen verdict for each generated SQL statement.
SELECT reply_id,
       CASE WHEN NOT starts_with(u, 'SELECT') THEN 'not_select'
            WHEN regexp_matches(u, 'INSERT|UPDATE|DELETE|DROP|ALTER|TRUNCATE') THEN 'blocked_word'
            ELSE 'pass' END AS verdict
FROM (SELECT reply_id, upper(regexp_replace(raw_reply, '^\s+|\s+$', '', 'g')) AS u
      FROM model_replies WHERE task = 'sql' AND raw_reply IS NOT NULL)
