-- The largest absolute month-over-month change of every revenue account.
WITH cur AS (
  SELECT line_id, subsidiary, statement, trim(account_code) AS account_code, account_name,
         nullif(trim(customer), '') AS customer, period, amount, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM ledger_lines)
  WHERE rn = 1 AND NOT is_void
),
plp AS (SELECT DISTINCT subsidiary, period FROM cur WHERE statement = 'PL'),
ra AS (
  SELECT subsidiary, account_code, period, sum(coalesce(amount, 0)) AS amount
  FROM cur WHERE statement = 'PL' AND account_code LIKE '511%' GROUP BY ALL
),
accs AS (SELECT DISTINCT subsidiary, account_code FROM ra),
g AS (
  SELECT a.subsidiary, a.account_code, p.period, coalesce(ra.amount, 0) AS amount
  FROM accs a JOIN plp p USING (subsidiary) LEFT JOIN ra USING (subsidiary, account_code, period)
),
t AS (
  SELECT subsidiary, account_code, lag(period) OVER w AS from_period, period AS to_period,
         lag(amount) OVER w AS prev, amount AS curr
  FROM g WINDOW w AS (PARTITION BY subsidiary, account_code ORDER BY period)
),
changes AS (
  SELECT subsidiary, account_code, from_period, to_period, prev::DOUBLE AS prev_value,
         curr::DOUBLE AS curr_value, (curr - prev)::DOUBLE AS change,
         coalesce((curr - prev)::DOUBLE / nullif(prev::DOUBLE, 0) * 100, 0) AS pct_change
  FROM t WHERE from_period IS NOT NULL
),
biggest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subsidiary, account_code
                                 ORDER BY abs(change) DESC, to_period) AS rn FROM changes)
  WHERE rn = 1
)
SELECT * FROM biggest
