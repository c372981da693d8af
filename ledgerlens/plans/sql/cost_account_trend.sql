-- Revenue, cost of sales and number of cost accounts per subsidiary and PL month.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
rc AS (
  SELECT subsidiary, period,
    sum(CASE WHEN account_code LIKE '511%' THEN coalesce(amount, 0) ELSE 0 END) AS revenue,
    sum(CASE WHEN account_code LIKE '632%' THEN coalesce(amount, 0) ELSE 0 END) AS total_cost,
    count(DISTINCT CASE WHEN account_code LIKE '632%' THEN account_code END) AS cost_accounts
  FROM cur WHERE statement = 'PL' GROUP BY ALL
)
SELECT subsidiary, period, revenue, total_cost, cost_accounts FROM rc
