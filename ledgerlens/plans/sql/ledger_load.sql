-- Current lines: latest version per line, voided lines removed, texts trimmed.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
)
SELECT line_id, subsidiary, statement, account_code, account_name, customer, period,
       amount, loaded_at
FROM cur
