-- Document sources whose access list holds the role 'risk'.
SELECT source, doc_type FROM doc_sources WHERE coalesce(list_contains(access_groups, 'risk'), false)
