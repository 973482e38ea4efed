-- F1 of the rule engine's flags against fraud labels.
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT count(*) FILTER (WHERE flag_reason IS NOT NULL AND is_fraud = 1) AS tp,
             count(*) FILTER (WHERE flag_reason IS NOT NULL AND is_fraud <> 1) AS fp,
             count(*) FILTER (WHERE flag_reason IS NULL AND is_fraud = 1) AS fn
      FROM (SELECT DISTINCT * FROM card_txns))
