-- Months covered per subsidiary and statement, gaps, accounts and late lines.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
s AS (
  SELECT subsidiary, statement, min(period) AS first_period, max(period) AS last_period,
         count(DISTINCT period) AS periods, count(DISTINCT account_code) AS accounts,
         count(*) FILTER (WHERE loaded_at > (last_day(period)::TIMESTAMP + INTERVAL 31 DAY)) AS late_lines,
         list(DISTINCT period) AS present
  FROM cur GROUP BY ALL
)
SELECT subsidiary, statement, first_period, last_period, periods,
       list_sort(list_filter(
         list_transform(generate_series(0, (date_diff('month', first_period, last_period))::BIGINT),
                        lambda i: (first_period + to_months(i::INTEGER))::DATE),
         lambda d: NOT list_contains(present, d))) AS missing,
       accounts, late_lines
FROM s
