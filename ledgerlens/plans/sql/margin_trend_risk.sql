-- Months whose gross-margin percent moved by more than one point; drops beyond two are risk.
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
g AS (
  SELECT subsidiary, period, revenue > 0 AS pos,
         CASE WHEN revenue > 0 THEN (revenue - total_cost)::DOUBLE / revenue::DOUBLE * 100 END AS gm_pct
  FROM rc
),
s AS (
  SELECT *, coalesce(lag(gm_pct) OVER w, 0) AS prev_gm_pct, lag(period) OVER w AS prev_period
  FROM g WINDOW w AS (PARTITION BY subsidiary ORDER BY period)
)
SELECT subsidiary, period, gm_pct, prev_gm_pct, gm_pct - prev_gm_pct AS gm_change,
       CASE WHEN gm_pct - prev_gm_pct < -2 THEN 'RISK' ELSE 'NOTE' END AS level
FROM s WHERE pos AND prev_period IS NOT NULL AND abs(gm_pct - prev_gm_pct) > 1
