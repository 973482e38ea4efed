-- SQL NULLs per column of the raw card feed.
UNPIVOT (
  SELECT count(*) - count(COLUMNS(*)) FROM card_txns
) ON COLUMNS(*) INTO NAME column_name VALUE nulls
