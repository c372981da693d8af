-- Delivered ledger rows that fail validation, with the reason.
WITH r AS (
  SELECT *,
    CASE WHEN line_id IS NULL THEN 'null line_id'
         WHEN loaded_at IS NULL THEN 'null loaded_at'
         WHEN is_void IS NULL THEN 'null is_void'
         WHEN subsidiary IS NULL THEN 'null subsidiary'
         WHEN statement IS NULL OR statement NOT IN ('BS', 'PL') THEN 'statement not BS or PL'
         WHEN period IS NULL THEN 'null period'
         WHEN day(period) <> 1 THEN 'period not first of month'
    END AS reason
  FROM ledger_lines
)
SELECT line_id, subsidiary, statement, account_code, period, amount, is_void, loaded_at, reason
FROM r WHERE reason IS NOT NULL
