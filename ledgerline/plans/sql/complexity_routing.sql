-- Requests and traffic share per model route from the complexity labels.
SELECT route, count(*) AS requests, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN lower(regexp_replace(raw_reply, '^\s+|\s+$', '', 'g')) = 'complex' THEN 'large' ELSE 'small' END AS route
      FROM model_replies WHERE task = 'route_label' AND raw_reply IS NOT NULL)
GROUP BY route
