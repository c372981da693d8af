-- Monthly value of each account per subsidiary and statement.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
)
SELECT subsidiary, statement, account_code, period,
       sum(coalesce(amount, 0)) AS amount, count(*) AS lines
FROM cur
GROUP BY ALL
