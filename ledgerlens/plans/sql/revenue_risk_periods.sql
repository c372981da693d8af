-- Month pairs whose total revenue moved by more than five percent.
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
),
trend AS (
  SELECT subsidiary, lag(period) OVER w AS from_period, period AS to_period,
         lag(revenue) OVER w AS prev, revenue AS curr
  FROM rc WINDOW w AS (PARTITION BY subsidiary ORDER BY period)
),
pairs AS (
  SELECT subsidiary, from_period, to_period, prev::DOUBLE AS prev_value, curr::DOUBLE AS curr_value,
         (curr - prev)::DOUBLE AS change,
         coalesce((curr - prev)::DOUBLE / nullif(prev::DOUBLE, 0) * 100, 0) AS pct_change
  FROM trend WHERE from_period IS NOT NULL
)
SELECT subsidiary, to_period,
       strftime(from_period, '%b %Y') || ' → ' || strftime(to_period, '%b %Y') AS period_label,
       change, pct_change,
       CASE WHEN abs(pct_change) > 20 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level,
       'Revenue changed by ' || CASE WHEN pct_change >= 0 THEN '+' ELSE '' END
         || printf('%.1f', pct_change) || '%' AS description
FROM pairs WHERE abs(pct_change) > 5
