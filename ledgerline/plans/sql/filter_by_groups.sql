-- Document sources readable by a user in the support group.
SELECT source, doc_type, access_groups FROM doc_sources
WHERE coalesce(list_has_any(access_groups, ['support']), false)
