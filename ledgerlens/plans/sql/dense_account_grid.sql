-- Dense account-by-period grid per subsidiary and statement.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
am AS (
  SELECT subsidiary, statement, account_code, period, sum(coalesce(amount, 0)) AS amount
  FROM cur GROUP BY ALL
),
pers AS (SELECT DISTINCT subsidiary, statement, period FROM cur),
accts AS (SELECT DISTINCT subsidiary, statement, account_code FROM cur),
grid AS (
  SELECT a.subsidiary, a.statement, a.account_code, p.period,
         coalesce(am.amount, 0) AS amount, am.amount IS NULL AS filled
  FROM accts a JOIN pers p USING (subsidiary, statement)
  LEFT JOIN am USING (subsidiary, statement, account_code, period)
)
SELECT subsidiary, statement, account_code, period, amount, filled FROM grid
